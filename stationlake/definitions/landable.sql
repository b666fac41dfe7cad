-- The catalog stations that have a storage name of their own.
-- uses: slugs
SELECT station, slug
FROM stations JOIN slugs USING (station)
QUALIFY count(*) OVER (PARTITION BY slug) = 1 AND length(slug) BETWEEN 1 AND 200
