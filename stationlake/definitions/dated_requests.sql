-- The typed requests with their dates and times parsed; null where they are malformed.
SELECT request_id, station, family,
    CASE WHEN regexp_full_match(date_from, '\d{4}-\d\d-\d\d') AND date_from >= '0001'
        THEN try_cast(date_from AS DATE) END AS date_from,
    CASE WHEN regexp_full_match(date_to, '\d{4}-\d\d-\d\d') AND date_to >= '0001'
        THEN try_cast(date_to AS DATE) END AS date_to,
    CASE WHEN time_from IS NULL THEN TIME '00:00'
        WHEN regexp_full_match(time_from, '([01]\d|2[0-3]):[0-5]\d')
        THEN try_cast(time_from AS TIME) END AS time_from,
    CASE WHEN time_to IS NULL THEN TIME '23:59'
        WHEN regexp_full_match(time_to, '([01]\d|2[0-3]):[0-5]\d')
        THEN try_cast(time_to AS TIME) END AS time_to
FROM requests
