-- uses: planned, landable
WITH delivered AS (
    SELECT station, date_trunc('month', ts)::DATE AS date_from,
        ts >= '2025-01-01' AND received_at < '2025-09-30' AS backfilled,
        received_at >= '2025-01-01 12:00' AS streamed,
        ts < '2025-01-01' AS caught_up
    FROM readings
), plan AS (
    SELECT station, family, date_from, if(family = 'METEO', 6, 7) AS width
    FROM planned JOIN landable USING (station)
)
SELECT station, family, date_from AS month_start,
    width * count(*) FILTER (backfilled) AS n_after_backfill,
    width * count(*) FILTER (backfilled OR streamed) AS n_after_stream,
    width * count(*) FILTER (backfilled OR streamed OR caught_up) AS n_after_catchup
FROM plan LEFT JOIN delivered USING (station, date_from)
GROUP BY station, family, date_from, width
