-- uses: hourly
SELECT station, parameter, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day,
    count(*) AS n_hours, avg(value) AS mean_value, median(value) AS median_value
FROM hourly
WHERE is_pollutant
GROUP BY ALL
