-- uses: planned
SELECT * FROM planned
