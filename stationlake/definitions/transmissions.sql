-- One copy of each reading that has a time and a catalog label.
SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND station IN (SELECT station FROM stations)
