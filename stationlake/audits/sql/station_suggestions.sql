-- uses: slugs
WITH unknown AS (
    SELECT station AS station_text, lower(slug) AS typed, count(*) AS n_rows
    FROM (SELECT station FROM readings UNION ALL SELECT station FROM requests)
    JOIN slugs USING (station)
    WHERE station NOT IN (SELECT station FROM stations)
    GROUP BY ALL
), labels AS (
    SELECT station_id, station, lower(slug) AS label FROM stations JOIN slugs USING (station)
)
SELECT station_text, n_rows, station, levenshtein(typed, label)::INT AS distance
FROM unknown LEFT JOIN labels ON typed <> '' AND label <> '' AND levenshtein(typed, label) <= 3
QUALIFY row_number() OVER (PARTITION BY station_text ORDER BY distance, station_id) = 1
