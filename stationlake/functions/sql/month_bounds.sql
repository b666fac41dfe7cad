-- uses: dated_requests
SELECT request_id, date_from, (date_from + INTERVAL 1 MONTH)::DATE - 1 AS date_to
FROM dated_requests
