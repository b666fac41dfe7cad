-- uses: hourly
WITH totals AS (
    SELECT parameter, scope, CASE scope WHEN 'station' THEN station ELSE 'all' END AS place,
        coalesce(left(hour_start::VARCHAR, width), 'all') AS period,
        left((hour_start - INTERVAL 1 YEAR)::VARCHAR, width) AS period_before,
        count(*) AS n_hours, avg(value) AS mean_value, max(value) AS max_value
    FROM hourly, (VALUES ('station'), ('network')) s(scope), (VALUES (7), (4), (NULL)) p(width)
    WHERE is_pollutant
    GROUP BY ALL
)
SELECT t.parameter, t.scope, t.place AS station, t.period, t.n_hours, t.mean_value, t.max_value,
    b.mean_value AS mean_year_before
FROM totals t
LEFT JOIN totals b ON b.parameter = t.parameter AND b.scope = t.scope AND b.place = t.place
    AND b.period = t.period_before
