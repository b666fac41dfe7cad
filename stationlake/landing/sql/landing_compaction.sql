-- uses: landed
SELECT year, family, station, count(*) AS n_rows, count(value) AS n_values,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM landed
GROUP BY ALL
