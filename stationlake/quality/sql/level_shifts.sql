-- uses: clean
WITH days AS (
    SELECT station, parameter, ts::DATE AS day, avg(value) AS mean
    FROM clean
    WHERE is_pollutant
    GROUP BY ALL
), ratios AS (
    SELECT station, parameter, day, mean / nullif(median(mean) OVER together, 0) AS ratio
    FROM days
    WINDOW together AS (PARTITION BY parameter, day)
    QUALIFY count(*) OVER together >= 5 AND median(mean) OVER together > 0
), splits AS (
    SELECT station, parameter, day, count(*) OVER earlier AS m, count(*) OVER later AS n,
        avg(ratio) OVER earlier AS ratio_before, avg(ratio) OVER later AS ratio_after
    FROM ratios
    WINDOW series AS (PARTITION BY station, parameter ORDER BY day),
        earlier AS (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station, parameter, m + n AS n_days, day AS shift_day, ratio_before, ratio_after
FROM splits
WHERE m >= 5 AND n >= 5
QUALIFY row_number() OVER (PARTITION BY station, parameter
    ORDER BY round(m * n / (m + n) * (ratio_after - ratio_before) ** 2, 9) DESC, day) = 1
