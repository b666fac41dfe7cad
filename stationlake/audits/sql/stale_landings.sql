WITH landings AS (
    SELECT station, family, date_trunc('month', date_from)::DATE AS month_start,
        max(started_at) AS landed_at
    FROM task_runs
    WHERE run_state = 'success'
    GROUP BY ALL
)
SELECT l.*, count(DISTINCT reading_id) FILTER (received_at <= landed_at) AS n_held,
    count(DISTINCT reading_id) FILTER (received_at > landed_at) AS n_missed,
    max(received_at) AS last_received_at,
    landed_at < month_start + INTERVAL 1 MONTH AS ran_early
FROM landings l JOIN readings x ON x.station = l.station AND date_trunc('month', ts) = month_start
GROUP BY ALL
HAVING n_missed > 0
