-- Each hourly pollutant mean beside the median of the five or more stations that have one.
-- uses: hourly
SELECT station, hour_start, parameter, value, median(value) OVER together AS network
FROM hourly
WHERE is_pollutant
WINDOW together AS (PARTITION BY parameter, hour_start)
QUALIFY count(*) OVER together >= 5
