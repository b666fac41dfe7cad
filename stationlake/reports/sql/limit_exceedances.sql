-- uses: hourly
WITH limited AS (
    SELECT *, year(hour_start)::INT AS year FROM hourly JOIN parameter_limits ON code = parameter
    WHERE hourly_limit IS NOT NULL OR daily_limit IS NOT NULL
), days AS (
    SELECT station, year, parameter, count(*) >= 18 AS complete,
        round(avg(value), 9) > daily_limit AS above
    FROM limited
    GROUP BY station, year, parameter, daily_limit, hour_start::DATE
), by_day AS (
    SELECT station, year, parameter, count(*) FILTER (complete) AS n_days,
        sum(complete::INT * above::INT)::BIGINT AS n_days_over
    FROM days
    GROUP BY ALL
)
SELECT station, year, parameter, count(*) AS n_hours,
    sum((round(value, 9) > hourly_limit)::INT)::BIGINT AS n_hours_over, n_days, n_days_over,
    avg(value) AS annual_mean, list(value ORDER BY value)[(98 * count(*) + 99) // 100] AS p98
FROM limited JOIN by_day USING (station, year, parameter)
GROUP BY ALL
