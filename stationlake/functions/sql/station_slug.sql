-- uses: slugs
SELECT request_id, slug FROM requests LEFT JOIN slugs USING (station)
