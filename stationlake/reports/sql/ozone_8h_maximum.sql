-- uses: hourly
WITH windows AS (
    SELECT station, hour_start + to_hours(k) AS closing, avg(value) AS mean
    FROM hourly, range(8) steps(k)
    WHERE parameter = 'O3'
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT station, closing::DATE AS day, count(*) AS n_windows, max(mean) AS max_8h,
    count(*) >= 18 AS complete
FROM windows
GROUP BY ALL
