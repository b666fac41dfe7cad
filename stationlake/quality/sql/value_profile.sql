-- uses: raw_values
WITH judged AS (
    SELECT DISTINCT v.*, value BETWEEN low AND high AS valid
    FROM raw_values v JOIN stations USING (station) JOIN parameter_limits ON code = parameter
    WHERE ts IS NOT NULL
)
SELECT station, date_trunc('month', ts)::DATE AS month_start, parameter,
    count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (NOT valid) AS n_outside, min(value) FILTER (valid) AS min_value,
    max(value) FILTER (valid) AS max_value, avg(value) FILTER (valid) AS mean_value
FROM judged
GROUP BY ALL
