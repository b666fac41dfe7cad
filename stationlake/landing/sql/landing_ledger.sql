-- uses: extracts
SELECT landing_key, station, family, date_from, n_rows FROM extracts
