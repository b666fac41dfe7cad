-- uses: checked_requests
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN label END AS station,
    CASE WHEN status = 'ok' THEN upper(family) <> fetched END AS family_fallback,
    CASE WHEN status = 'ok' THEN span_start = date_trunc('month', span_start)
        AND span_end = span_start + INTERVAL 1 MONTH END AS whole_month
FROM checked_requests
