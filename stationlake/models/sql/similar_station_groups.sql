-- uses: hourly
WITH RECURSIVE no2 AS (
    SELECT station_id, hour_start, value FROM hourly JOIN stations USING (station)
    WHERE parameter = 'NO2'
), links AS (
    SELECT a.station_id, b.station_id AS neighbour
    FROM no2 a JOIN no2 b ON a.hour_start = b.hour_start AND a.station_id <> b.station_id
    GROUP BY ALL
    HAVING count(*) >= 24 AND round(corr(a.value, b.value), 9) >= 0.92
        AND least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 0.000001
), reached AS (
    SELECT station, station_id AS origin, station_id FROM stations
    UNION
    SELECT station, origin, neighbour FROM reached JOIN links USING (station_id)
)
SELECT station, min(station_id) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.station_id = origin) AS n_links
FROM reached
GROUP BY station, origin
