-- uses: checked_requests
SELECT request_id, label AS station, count(reading_id) AS n_readings,
    sum(CASE fetched WHEN 'METEO' THEN list_count([r, dd, vv, tmp, prb, hr])
        ELSE list_count([pm10, pm25, no2, o3, so2, co, co2]) END)::BIGINT AS n_values
FROM checked_requests
LEFT JOIN readings x ON x.station = label AND ts >= span_start AND ts < span_end
WHERE status = 'ok'
GROUP BY request_id, label
