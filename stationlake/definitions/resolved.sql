-- For each typed station text: how many labels it could mean, and the label if there is one.
WITH typed AS (SELECT station AS text FROM requests UNION SELECT station FROM raw_files)
SELECT text, count(station) AS n_hits, CASE WHEN count(station) = 1 THEN min(station) END AS label
FROM typed
LEFT JOIN (SELECT station AS equal FROM stations) ON equal = text
LEFT JOIN stations ON station = equal OR equal IS NULL AND contains(lower(station), lower(text))
GROUP BY text
