WITH attempts AS (
    SELECT *, date_trunc('month', date_from)::DATE AS month_start,
        row_number() OVER (PARTITION BY station, family, date_trunc('month', date_from)
            ORDER BY started_at DESC NULLS LAST, attempt_id DESC) = 1 AS is_latest
    FROM task_runs
    WHERE family IN ('METEO', 'CONTAMINANTE')
), states AS (
    SELECT station, month_start, count(*) AS n_attempts,
        max(run_state) FILTER (is_latest AND family = 'METEO') AS meteo_state,
        max(run_state) FILTER (is_latest AND family = 'CONTAMINANTE') AS contaminante_state
    FROM attempts
    GROUP BY ALL
)
SELECT *, CASE WHEN meteo_state = 'success' AND contaminante_state = 'success' THEN 'success'
    WHEN meteo_state = 'failed' THEN 'blocked'
    WHEN contaminante_state = 'failed' THEN 'failed'
    ELSE 'open' END AS status
FROM states
