-- A span starts with each request that no earlier request reaches.
-- uses: checked_requests
WITH valid AS (SELECT * FROM checked_requests WHERE status = 'ok'), starts AS (
    SELECT DISTINCT label, fetched, span_start FROM valid a
    WHERE NOT EXISTS (
        SELECT 1 FROM valid b
        WHERE b.label = a.label AND b.fetched = a.fetched
            AND b.span_start < a.span_start AND b.span_end >= a.span_start)
)
SELECT s.label AS station, s.fetched AS family, s.span_start, max(v.span_end) AS span_end,
    count(*) AS n_requests
FROM valid v
ASOF JOIN starts s ON v.label = s.label AND v.fetched = s.fetched AND v.span_start >= s.span_start
GROUP BY s.label, s.fetched, s.span_start
