-- uses: transmissions
SELECT * FROM transmissions
