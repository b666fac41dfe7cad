-- uses: raw_values
SELECT DISTINCT correction_id, reading_id, station, ts, parameter, value AS old_value, new_value,
    issued_at
FROM corrections JOIN raw_values USING (reading_id)
WHERE code = parameter
