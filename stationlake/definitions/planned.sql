-- One request per catalog station, family and month.
-- uses: months
SELECT station, family, month_start AS date_from, last_day(month_start) AS date_to,
    '00:00' AS time_from, '23:59' AS time_to
FROM stations, months, (VALUES ('METEO'), ('CONTAMINANTE')) f(family)
