-- uses: keyed_files
SELECT sha256(content) AS sha256, octet_length(content) AS n_bytes, count(*) AS n_downloads,
    count(DISTINCT landing_key) AS n_keys, min(seq) AS first_seq,
    arg_min(landing_key, seq) AS first_key
FROM keyed_files
GROUP BY content
HAVING n_keys >= 2
