-- The complete downloads with their key, and whether that key is safe to store at.
-- DuckDB upper-cases letter by letter, so the sharp s is spelt out first, as Unicode has it.
-- uses: slugs
SELECT f.*,
    concat_ws('/', year(date_from), month(date_from), upper(replace(family, 'ß', 'ss')),
        slug || '.xlsx') AS landing_key,
    regexp_full_match(family, '[A-Za-z]{1,255}') AND length(slug) BETWEEN 1 AND 200 AS accepted
FROM raw_files f JOIN slugs USING (station)
WHERE family IS NOT NULL AND date_from IS NOT NULL AND content IS NOT NULL
