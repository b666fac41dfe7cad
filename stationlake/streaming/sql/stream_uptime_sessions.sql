-- uses: transmissions
WITH marked AS (
    SELECT station, ts,
        coalesce(ts > lag(ts) OVER (PARTITION BY station ORDER BY ts) + INTERVAL 90 MINUTE, true)
            AS opens
    FROM transmissions
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station ORDER BY ts) AS spell FROM marked
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings
FROM numbered
GROUP BY station, spell
