-- uses: network_hours
SELECT station, parameter, date_trunc('month', hour_start)::DATE AS month_start,
    count(*) AS n_hours, avg(value) AS station_mean, avg(network) AS network_mean,
    avg(value) / nullif(avg(network), 0) AS ratio
FROM network_hours
GROUP BY ALL
