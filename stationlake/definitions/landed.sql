-- The table that a full backfill lands.
-- uses: raw_values, landable
SELECT year(ts)::INT AS year, month(ts)::INT AS month, family, slug AS station_slug,
    reading_id, station, ts, parameter, value
FROM raw_values JOIN landable USING (station)
WHERE ts >= '2023-01-01' AND ts < '2025-12-01'
