-- The typed requests with their status, label, fetched family and half-open span.
-- uses: dated_requests, resolved
SELECT q.*, label,
    CASE WHEN upper(family) = 'CONTAMINANTE' THEN 'CONTAMINANTE' ELSE 'METEO' END AS fetched,
    date_from + time_from AS span_start,
    date_to + time_to + INTERVAL 1 MINUTE AS span_end,
    CASE WHEN date_from IS NULL OR date_to IS NULL THEN 'bad_date'
        WHEN time_from IS NULL OR time_to IS NULL THEN 'bad_time'
        WHEN date_from + time_from > date_to + time_to THEN 'reversed'
        WHEN family IS NULL OR NOT regexp_full_match(family, '[A-Za-z]+') THEN 'bad_family'
        WHEN coalesce(n_hits, 0) = 0 THEN 'unknown_station'
        WHEN n_hits > 1 THEN 'ambiguous_station'
        ELSE 'ok' END AS status
FROM dated_requests q LEFT JOIN resolved ON text = station
