-- uses: clean
WITH sectors AS (
    SELECT p.station, p.parameter,
        CASE WHEN vv.value < 0.5 THEN -1 ELSE floor((dd.value + 11.25) / 22.5)::INT % 16 END
            AS sector,
        count(*) AS n_values, avg(p.value) AS mean_value
    FROM clean p
    JOIN clean dd ON dd.reading_id = p.reading_id AND dd.parameter = 'DD'
    JOIN clean vv ON vv.reading_id = p.reading_id AND vv.parameter = 'VV'
    WHERE p.is_pollutant
    GROUP BY ALL
)
SELECT *, n_values / sum(n_values) OVER (PARTITION BY station, parameter) AS share FROM sectors
