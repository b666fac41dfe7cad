-- uses: clean
SELECT station, parameter, date_trunc('hour', ts) - to_hours(k) AS window_start,
    date_trunc('hour', ts) + to_hours(24 - k) AS window_end,
    count(*) AS n_values, avg(value) AS mean_value
FROM clean, range(24) steps(k)
WHERE parameter IN ('PM10', 'PM25')
GROUP BY ALL
