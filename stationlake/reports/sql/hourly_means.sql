-- uses: clean
WITH sums AS (
    SELECT station, date_trunc('hour', ts) AS hour_start, parameter, count(*) AS n_values,
        avg(value) AS mean, sum(sin(radians(value))) AS east, sum(cos(radians(value))) AS north
    FROM clean
    GROUP BY ALL
)
SELECT station, hour_start, parameter, n_values,
    CASE WHEN parameter <> 'DD' THEN mean
        WHEN sqrt(east * east + north * north) >= 0.000001
        THEN round((degrees(atan2(east, north)) + 360) % 360, 3) % 360 END AS mean_value
FROM sums
