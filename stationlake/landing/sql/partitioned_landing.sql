-- uses: landed
SELECT year, month, family, station_slug, count(*) AS n_rows,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM landed
WHERE year <> 2025 OR family <> 'METEO' OR day(ts) = 1
GROUP BY ALL
