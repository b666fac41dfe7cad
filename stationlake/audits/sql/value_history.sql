-- uses: raw_values
WITH cells AS (
    SELECT DISTINCT * FROM raw_values WHERE station IS NOT NULL AND ts IS NOT NULL
), events AS (
    SELECT station, ts, parameter, value, 'reading' AS origin, received_at AS valid_from,
        reading_id AS id
    FROM cells
    UNION ALL
    SELECT station, ts, parameter, new_value, 'correction', issued_at, correction_id
    FROM cells JOIN corrections USING (reading_id)
    WHERE code = parameter
), counted AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (
        PARTITION BY station, ts, parameter, valid_from ORDER BY origin = 'reading', id DESC) = 1
), changes AS (
    SELECT * FROM counted
    WINDOW cell AS (PARTITION BY station, ts, parameter ORDER BY valid_from)
    QUALIFY row_number() OVER cell = 1 OR value IS DISTINCT FROM lag(value) OVER cell
)
SELECT station, ts, parameter, (row_number() OVER cell)::INT AS version, value, origin, valid_from,
    lead(valid_from) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY station, ts, parameter ORDER BY valid_from)
QUALIFY count(*) OVER (PARTITION BY station, ts, parameter) >= 2
