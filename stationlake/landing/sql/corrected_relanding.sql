-- uses: landed
WITH latest AS (
    SELECT * FROM corrections
    QUALIFY row_number() OVER (
        PARTITION BY reading_id, code ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT l.* REPLACE (CASE WHEN c.code IS NULL THEN l.value ELSE c.new_value END AS value)
FROM landed l LEFT JOIN latest c ON c.reading_id = l.reading_id AND c.code = l.parameter
