-- uses: hourly
SELECT station, hour_start::DATE AS day, parameter, count(*) AS n_hours, avg(value) AS mean_value,
    min(value) AS min_value, max(value) AS max_value, count(*) >= 18 AS complete
FROM hourly
WHERE parameter <> 'DD'
GROUP BY ALL
