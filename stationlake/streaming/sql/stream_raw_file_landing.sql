-- uses: keyed_files
SELECT landing_key, max(seq) AS seq, count(*) AS n_downloads,
    arg_max(octet_length(content), seq) AS n_bytes, arg_max(md5(content), seq) AS md5
FROM keyed_files
WHERE accepted
GROUP BY landing_key
