-- The hourly means above their hourly limit.
-- uses: hourly
SELECT station, hour_start, parameter, value
FROM hourly JOIN parameter_limits ON code = parameter
WHERE round(value, 9) > hourly_limit
