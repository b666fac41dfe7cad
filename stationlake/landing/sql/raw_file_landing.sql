-- uses: keyed_files
SELECT landing_key, seq, octet_length(content) AS n_bytes, md5(content) AS md5
FROM keyed_files
WHERE accepted
QUALIFY seq = max(seq) OVER (PARTITION BY landing_key)
