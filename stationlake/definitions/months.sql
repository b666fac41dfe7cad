-- The months of a full backfill.
SELECT month_start::DATE AS month_start
FROM generate_series(DATE '2023-01-01', DATE '2025-11-01', INTERVAL 1 MONTH) m(month_start)
