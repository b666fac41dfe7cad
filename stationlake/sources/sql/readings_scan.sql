WITH fields AS (
    SELECT line_id, file_name, string_split(line_text, ';') AS f
    FROM export_lines
    WHERE regexp_full_match(
        line_text, '[^;]+;\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(;(-?\d+(\.\d+)?)?){13}')
)
SELECT line_id, file_name, f[1] AS station, try_cast(f[2] AS TIMESTAMP) AS ts,
    try_cast(f[3] AS DOUBLE) AS pm10, try_cast(f[4] AS DOUBLE) AS pm25,
    try_cast(f[5] AS DOUBLE) AS no2, try_cast(f[6] AS DOUBLE) AS o3,
    try_cast(f[7] AS DOUBLE) AS so2, try_cast(f[8] AS DOUBLE) AS co,
    try_cast(f[9] AS DOUBLE) AS co2, try_cast(f[10] AS DOUBLE) AS r,
    try_cast(f[11] AS DOUBLE) AS dd, try_cast(f[12] AS DOUBLE) AS vv,
    try_cast(f[13] AS DOUBLE) AS tmp, try_cast(f[14] AS DOUBLE) AS prb,
    try_cast(f[15] AS DOUBLE) AS hr
FROM fields
WHERE try_cast(f[2] AS TIMESTAMP) >= '0001-01-01'
