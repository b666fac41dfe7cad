-- uses: exceeding
WITH polluted AS (
    SELECT * FROM exceeding QUALIFY count(*) OVER (PARTITION BY parameter, hour_start) >= 3
), numbered AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY parameter ORDER BY hour_start))
        AS episode
    FROM polluted
)
SELECT parameter, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    count(DISTINCT hour_start) AS n_hours, count(DISTINCT station) AS n_stations, max(value) AS peak
FROM numbered
GROUP BY parameter, episode
