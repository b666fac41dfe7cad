-- uses: hourly
WITH holes AS (
    SELECT *, lead(value) OVER series AS next_value,
        date_diff('hour', hour_start, lead(hour_start) OVER series)::INT - 1 AS gap_hours
    FROM hourly
    WHERE is_pollutant
    WINDOW series AS (PARTITION BY station, parameter ORDER BY hour_start)
)
SELECT station, parameter, hour_start + to_hours(k) AS hour_start, gap_hours,
    value + (next_value - value) * k / (gap_hours + 1) AS value
FROM holes JOIN generate_series(1, 3) steps(k) ON k <= gap_hours
WHERE gap_hours <= 3
