-- Thirteen rows per row of readings, nulls included.
SELECT reading_id, station, ts, received_at, upper(code) AS parameter, value,
    CASE WHEN code IN ('r', 'dd', 'vv', 'tmp', 'prb', 'hr') THEN 'METEO' ELSE 'CONTAMINANTE' END
        AS family
FROM readings
UNPIVOT INCLUDE NULLS (
    value FOR code IN (pm10, pm25, no2, o3, so2, co, co2, r, dd, vv, tmp, prb, hr))
