-- uses: clean
WITH marked AS (
    SELECT *, coalesce(value <> lag(value) OVER series
        OR ts > lag(ts) OVER series + INTERVAL 2 HOUR, true) AS opens
    FROM clean
    WHERE is_pollutant
    WINDOW series AS (PARTITION BY station, parameter ORDER BY ts)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY station, parameter ORDER BY ts) AS run FROM marked
)
SELECT station, parameter, min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS value,
    count(*) AS n_values
FROM numbered
GROUP BY station, parameter, run
HAVING last_ts >= first_ts + INTERVAL 6 HOUR
