-- uses: planned, keyed_files
WITH mentions AS (
    SELECT station, family, date_from, 'plan' AS source FROM planned
    UNION SELECT station, family, date_from, 'run' FROM task_runs WHERE run_state = 'success'
    UNION SELECT station, family, date_from, 'file' FROM keyed_files
), flags AS (
    SELECT concat_ws('/', year(date_from), month(date_from), upper(replace(family, 'ß', 'ss')),
            slug || '.xlsx') AS landing_key,
        bool_or(source = 'plan') AS planned, bool_or(source = 'run') AS succeeded,
        bool_or(source = 'file') AS stored
    FROM mentions JOIN slugs USING (station)
    GROUP BY ALL
)
SELECT *, CASE WHEN NOT planned THEN 'unexpected'
    WHEN succeeded AND stored THEN 'ok'
    WHEN succeeded THEN 'lost'
    WHEN stored THEN 'unrecorded'
    ELSE 'pending' END AS status
FROM flags
