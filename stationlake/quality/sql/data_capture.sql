-- uses: hourly, months
SELECT s.station, month_start, code AS parameter, count(value) AS n_hours,
    count(value) / (24 * day(last_day(month_start))) AS capture
FROM stations s
CROSS JOIN months
CROSS JOIN parameter_limits
LEFT JOIN hourly h ON h.station = s.station AND h.parameter = code
    AND date_trunc('month', hour_start) = month_start
GROUP BY s.station, month_start, code
