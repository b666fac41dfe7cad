-- uses: checked_requests, slugs
WITH winners AS (
    SELECT *, concat_ws('/', year(date_from), month(date_from), upper(family), slug || '.xlsx')
        AS landing_key
    FROM checked_requests JOIN slugs USING (station)
    WHERE status = 'ok' AND length(slug) BETWEEN 1 AND 200 AND length('family=' || family) <= 255
    QUALIFY request_id = max(request_id) OVER (PARTITION BY landing_key)
)
SELECT landing_key, request_id, label AS station,
    count(reading_id) * CASE fetched WHEN 'METEO' THEN 6 ELSE 7 END AS n_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM winners
LEFT JOIN readings x ON x.station = label AND ts >= span_start AND ts < span_end
GROUP BY landing_key, request_id, label, fetched
