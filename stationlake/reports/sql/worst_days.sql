-- uses: hourly
WITH days AS (
    SELECT station, station_id, parameter, hour_start::DATE AS day, avg(value) AS mean_value
    FROM hourly JOIN stations USING (station)
    WHERE is_pollutant
    GROUP BY ALL
    HAVING count(*) >= 18
)
SELECT year(day)::INT AS year, parameter,
    (row_number() OVER (PARTITION BY year(day), parameter
        ORDER BY round(mean_value, 9) DESC, day, station_id))::INT AS rank,
    station, day, mean_value
FROM days
QUALIFY rank <= 10
