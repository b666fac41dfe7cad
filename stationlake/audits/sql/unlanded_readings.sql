-- uses: landable
SELECT DISTINCT reading_id, station, ts,
    CASE WHEN station IS NULL THEN 'no_station'
        WHEN station NOT IN (SELECT station FROM stations) THEN 'unknown_station'
        WHEN station NOT IN (SELECT station FROM landable) THEN 'unusable_slug'
        WHEN ts IS NULL THEN 'no_time'
        WHEN ts < '2023-01-01' OR ts >= '2025-12-01' THEN 'outside_span' END AS reason
FROM readings
WHERE NOT coalesce(
    station IN (SELECT station FROM landable) AND ts >= '2023-01-01' AND ts < '2025-12-01', false)
