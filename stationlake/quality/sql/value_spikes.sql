-- uses: clean
SELECT station, parameter, ts, reading_id, value,
    lag(value) OVER series AS previous_value, lead(value) OVER series AS next_value
FROM clean
WHERE is_pollutant
WINDOW series AS (PARTITION BY station, parameter ORDER BY ts)
QUALIFY previous_value > 0 AND next_value > 0
    AND value > 2 * previous_value AND value > 2 * next_value
    AND lag(ts) OVER series >= ts - INTERVAL 2 HOUR
    AND lead(ts) OVER series <= ts + INTERVAL 2 HOUR
