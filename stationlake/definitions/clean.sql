-- The current readings' values that their sensors can measure.
-- uses: current_readings
SELECT reading_id, station, ts, code AS parameter, value,
    code IN ('PM10', 'PM25', 'NO2', 'O3', 'SO2', 'CO', 'CO2') AS is_pollutant
FROM current_readings
UNPIVOT (value FOR name IN (pm10, pm25, no2, o3, so2, co, co2, r, dd, vv, tmp, prb, hr))
JOIN parameter_limits ON code = upper(name)
WHERE value BETWEEN low AND high
