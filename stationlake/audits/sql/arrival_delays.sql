-- uses: transmissions
SELECT station, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_readings,
    count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_over_hour,
    count(*) FILTER (received_at >= date_trunc('month', ts) + INTERVAL 1 MONTH) AS n_after_month,
    max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds,
    list(received_at ORDER BY received_at)[(99 * count(*) + 99) // 100] AS complete_at
FROM transmissions
GROUP BY ALL
