-- uses: hourly
WITH monthly AS (
    SELECT station, parameter, year(hour_start) AS year, month(hour_start) AS month,
        avg(value) AS mean
    FROM hourly
    WHERE is_pollutant
    GROUP BY ALL
)
SELECT station, parameter, count(*) AS n_pairs,
    median((b.mean - a.mean) / (b.year - a.year)) AS slope_per_year
FROM monthly a JOIN monthly b USING (station, parameter, month)
WHERE a.year < b.year
GROUP BY ALL
