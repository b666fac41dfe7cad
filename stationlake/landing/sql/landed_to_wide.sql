-- uses: transmissions, landable
SELECT t.* EXCLUDE (received_at)
FROM transmissions t JOIN landable USING (station)
WHERE ts >= '2023-01-01' AND ts < '2025-12-01'
