WITH winners AS (
    SELECT *, if(published, date_trunc('month', ts) + INTERVAL 1 MONTH, 'infinity') AS deadline
    FROM readings, (VALUES (true), (false)) editions(published)
    WHERE station IN (SELECT station FROM stations) AND ts IS NOT NULL AND received_at < deadline
    QUALIFY row_number() OVER (
        PARTITION BY published, station, ts ORDER BY received_at DESC, reading_id DESC) = 1
), cells AS (
    SELECT * FROM winners UNPIVOT INCLUDE NULLS (
        value FOR name IN (pm10, pm25, no2, o3, so2, co, co2, r, dd, vv, tmp, prb, hr))
), corrected AS (
    SELECT published, station, ts, upper(name) AS parameter,
        if(correction_id IS NULL, value, new_value) AS value
    FROM cells LEFT JOIN corrections c
        ON c.reading_id = cells.reading_id AND code = upper(name) AND issued_at < deadline
    QUALIFY row_number() OVER (
        PARTITION BY published, station, ts, name ORDER BY issued_at DESC, correction_id DESC) = 1
), hours AS (
    SELECT published, station, parameter, daily_limit, date_trunc('hour', ts) AS hour,
        avg(value) AS mean
    FROM corrected JOIN parameter_limits ON code = parameter
    WHERE value BETWEEN low AND high AND daily_limit IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT station, hour::DATE AS day, parameter, daily_limit,
        if(count(*) FILTER (published) >= 18, avg(mean) FILTER (published), NULL) AS published_mean,
        if(count(*) FILTER (NOT published) >= 18, avg(mean) FILTER (NOT published), NULL)
            AS final_mean
    FROM hours
    GROUP BY ALL
)
SELECT station, day, parameter, published_mean, final_mean,
    coalesce(round(published_mean, 9) > daily_limit, false) AS published_over,
    coalesce(round(final_mean, 9) > daily_limit, false) AS final_over
FROM days
WHERE (published_mean IS NULL) <> (final_mean IS NULL) OR abs(published_mean - final_mean) > 1e-6
