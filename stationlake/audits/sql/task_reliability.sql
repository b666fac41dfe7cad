WITH totals AS (
    SELECT station, family, count(*) AS n_attempts,
        count(*) FILTER (run_state = 'success') AS n_success,
        count(*) FILTER (run_state = 'failed') AS n_failed,
        median(epoch(ended_at - started_at)) FILTER (run_state = 'success') AS median_seconds,
        max(epoch(ended_at - started_at)) FILTER (run_state = 'success') AS max_seconds
    FROM task_runs
    GROUP BY ALL
), errors AS (
    SELECT station, family, split_part(error_text, chr(10), 1) AS top_error
    FROM task_runs
    WHERE run_state = 'failed' AND error_text IS NOT NULL
    GROUP BY station, family, top_error
    QUALIFY row_number() OVER (PARTITION BY station, family ORDER BY count(*) DESC, top_error) = 1
)
SELECT * FROM totals LEFT JOIN errors USING (station, family)
