-- uses: planned
SELECT p.*, count(attempt_id) AS n_attempts
FROM planned p
LEFT JOIN task_runs t ON t.station = p.station AND t.family = p.family
    AND t.date_from BETWEEN p.date_from AND p.date_to
GROUP BY ALL
HAVING count(*) FILTER (run_state = 'success') = 0
