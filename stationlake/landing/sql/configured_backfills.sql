-- uses: resolved, slugs
WITH typed AS (
    SELECT text, n_hits, label, slug
    FROM resolved JOIN slugs ON station = text
    WHERE text IN (SELECT station FROM requests)
), claims AS (
    SELECT slug, label FROM typed
    UNION SELECT slug, station FROM stations JOIN slugs USING (station)
), checked AS (
    SELECT text AS station_text, label AS station, slug, CASE
        WHEN n_hits = 0 THEN 'unknown_station'
        WHEN n_hits > 1 THEN 'ambiguous_station'
        WHEN length(slug) NOT BETWEEN 1 AND 200
            OR EXISTS (FROM claims c WHERE c.slug = typed.slug AND c.label <> typed.label)
            THEN 'unusable_slug'
        ELSE 'landed' END AS status
    FROM typed
)
SELECT *, CASE WHEN status = 'landed' THEN (
    SELECT 13 * count(*) FROM readings r
    WHERE r.station = checked.station AND ts >= '2023-01-01' AND ts < '2025-12-01') END AS n_rows
FROM checked
