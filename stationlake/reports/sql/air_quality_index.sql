-- uses: hourly
SELECT station, hour_start, max(100 * value / hourly_limit) AS index_value,
    first(code ORDER BY round(100 * value / hourly_limit, 9) DESC, code) AS parameter,
    count(*) AS n_parameters
FROM hourly JOIN parameter_limits ON code = parameter
WHERE hourly_limit > 0
GROUP BY station, hour_start
