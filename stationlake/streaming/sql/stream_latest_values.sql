-- uses: raw_values
WITH board AS (
    SELECT station, parameter, ts, reading_id, value
    FROM raw_values JOIN stations USING (station) JOIN parameter_limits ON code = parameter
    WHERE ts IS NOT NULL AND value BETWEEN low AND high
    QUALIFY row_number() OVER (
        PARTITION BY station, parameter ORDER BY ts DESC, received_at DESC, reading_id DESC) = 1
)
SELECT *, ts < max(ts) OVER () - INTERVAL 24 HOUR AS silent FROM board
