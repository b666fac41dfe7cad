-- uses: transmissions
SELECT station, ts AS gap_start, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3.6e9 AS gap_hours
FROM transmissions
QUALIFY gap_end > gap_start + INTERVAL 2 HOUR
