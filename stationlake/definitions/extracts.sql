-- Each extract of a full backfill with its key and what it holds.
-- uses: planned, landed
SELECT strftime(p.date_from, '%Y/%-m/') || p.family || '/' || s.slug || '.xlsx' AS landing_key,
    p.station, p.family, p.date_from, p.date_to,
    count(l.reading_id) AS n_rows,
    count(*) FILTER (l.parameter IN ('PM10', 'R')) AS n_readings,
    count(l.value) AS n_values, min(l.ts) AS first_ts, max(l.ts) AS last_ts
FROM planned p
JOIN landable s USING (station)
LEFT JOIN landed l
    ON l.station = p.station AND l.family = p.family AND date_trunc('month', l.ts) = p.date_from
GROUP BY ALL
