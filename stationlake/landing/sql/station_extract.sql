SELECT '2025/9/METEO/Avda_Rio_Zarvan_Glorieta.xlsx' AS landing_key,
    reading_id, station, ts, r, dd, vv, tmp, prb, hr
FROM readings
WHERE station = 'Avda. Río Zarván (Glorieta)' AND ts >= '2025-09-01' AND ts < '2025-10-01'
