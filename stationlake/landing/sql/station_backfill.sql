-- uses: extracts
SELECT landing_key, family, date_from, date_to, n_readings, n_values, first_ts, last_ts
FROM extracts
WHERE station = 'Avda. Río Zarván (Glorieta)'
