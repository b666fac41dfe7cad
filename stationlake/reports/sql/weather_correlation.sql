-- uses: hourly
SELECT station, p.parameter AS pollutant, w.parameter AS weather, count(*) AS n_hours,
    CASE WHEN least(max(p.value) - min(p.value), max(w.value) - min(w.value)) >= 0.000001
        THEN corr(p.value, w.value) END AS correlation
FROM hourly p JOIN hourly w USING (station, hour_start)
WHERE p.is_pollutant AND w.parameter IN ('R', 'VV', 'TMP', 'PRB', 'HR')
GROUP BY ALL
HAVING count(*) >= 24
