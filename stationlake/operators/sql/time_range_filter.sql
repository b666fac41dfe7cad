SELECT * FROM readings WHERE ts >= '2024-02-29 06:30:00' AND ts < '2025-09-30 19:00:00'
