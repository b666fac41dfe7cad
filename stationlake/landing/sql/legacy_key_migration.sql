-- uses: keyed_files, resolved, landable
WITH refiled AS (
    SELECT landing_key AS old_key, seq,
        year(date_from) || '/' || month(date_from) || '/'
            || CASE upper(family) WHEN 'CONTAMINANTE' THEN 'CONTAMINANTE' ELSE 'METEO' END
            || '/' || slug || '.xlsx' AS new_key
    FROM keyed_files f
    JOIN resolved ON text = f.station
    LEFT JOIN landable s ON s.station = label
    QUALIFY seq = max(seq) OVER (PARTITION BY landing_key)
)
SELECT *, CASE WHEN new_key IS NULL THEN 'unresolved'
    WHEN seq < max(seq) OVER (PARTITION BY new_key) THEN 'superseded'
    WHEN old_key = new_key THEN 'kept'
    ELSE 'moved' END AS action
FROM refiled
