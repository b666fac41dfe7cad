-- The slug of every station text in the tables. DuckDB has no NFKD, so the compatibility forms
-- found in station names (full-width letters, ordinals, ligatures, fractions, numerals) are listed.
WITH texts AS (
    SELECT station FROM stations
    UNION SELECT station FROM readings
    UNION SELECT station FROM requests
    UNION SELECT station FROM raw_files
    UNION SELECT station FROM task_runs
), folded AS (
    SELECT station, array_to_string(list_transform(string_split(station, ''), lambda c: CASE
        WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248)
        WHEN unicode(c) = 160 THEN ' '
        WHEN c = 'ª' THEN 'a'
        WHEN c = 'º' THEN 'o'
        WHEN c = 'ﬁ' THEN 'fi'
        WHEN c = '½' THEN '12'
        WHEN c = 'Ⅳ' THEN 'IV'
        ELSE strip_accents(c) END), '') AS plain
    FROM texts
    WHERE station IS NOT NULL
)
SELECT station, trim(regexp_replace(
    regexp_replace(plain, '[^\x00-\x7F]|\.', '', 'g'), '[^A-Za-z0-9]+', '_', 'g'), '_') AS slug
FROM folded
