-- The arithmetic mean of the clean values per station, clock hour and parameter.
-- uses: clean
SELECT station, date_trunc('hour', ts) AS hour_start, parameter, is_pollutant, avg(value) AS value
FROM clean
GROUP BY ALL
