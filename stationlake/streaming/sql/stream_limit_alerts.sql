-- uses: exceeding
WITH numbered AS (
    SELECT *, hour_start
        - to_hours(row_number() OVER (PARTITION BY station, parameter ORDER BY hour_start)) AS run
    FROM exceeding
)
SELECT station, parameter, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
    max(value) AS peak
FROM numbered
GROUP BY station, parameter, run
HAVING count(*) >= 3
