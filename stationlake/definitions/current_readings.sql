-- The reading received last for each station and time.
-- uses: transmissions
SELECT * FROM transmissions
QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY received_at DESC, reading_id DESC) = 1
