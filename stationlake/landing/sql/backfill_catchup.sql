-- uses: extracts
SELECT landing_key, station, family, date_from, n_rows
FROM extracts e
WHERE NOT EXISTS (
    SELECT 1 FROM task_runs t
    WHERE t.run_state = 'success' AND t.station = e.station AND t.family = e.family
        AND t.date_from BETWEEN e.date_from AND e.date_to)
