-- uses: dated_requests, slugs
SELECT request_id,
    year(date_from) || '/' || month(date_from) || '/' || upper(replace(family, 'ß', 'ss'))
        || '/' || slug || '.xlsx' AS landing_key
FROM dated_requests LEFT JOIN slugs USING (station)
