-- uses: slugs
SELECT station AS station_text, slug, count(*) OVER (PARTITION BY slug) AS n_texts,
    station IN (SELECT station FROM stations) AS in_catalog,
    (SELECT count(*) FROM raw_files f WHERE f.station = texts.station) AS n_files
FROM (
    SELECT station FROM stations
    UNION SELECT station FROM requests
    UNION SELECT station FROM raw_files
) texts
JOIN slugs USING (station)
QUALIFY slug = '' OR n_texts > 1
