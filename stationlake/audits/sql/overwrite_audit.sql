-- uses: keyed_files
WITH history AS (
    SELECT *, lead(content) OVER newest_first AS content_before,
        first(date_from) OVER newest_first AS last_from, first(date_to) OVER newest_first AS last_to
    FROM keyed_files
    WINDOW newest_first AS (PARTITION BY landing_key ORDER BY seq DESC)
)
SELECT landing_key, count(*) AS n_downloads, count(DISTINCT content) AS n_contents,
    count(*) FILTER (content <> content_before) AS n_changes, max(seq) AS last_seq,
    count(*) FILTER (date_from < last_from OR date_to > last_to) > 0 AS days_lost
FROM history
GROUP BY ALL
HAVING count(*) >= 2
