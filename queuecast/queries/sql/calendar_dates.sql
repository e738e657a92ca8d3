-- The dates of the dimensions as of the run, and as of the latest delivery.
SELECT
    basis,
    today,
    unnest(generate_series(DATE '2005-01-01', today - 1 + INTERVAL 2 YEAR, INTERVAL 1 DAY))::DATE AS park_date
FROM (
    SELECT 'run' AS basis, DATE '2025-11-12' AS today
    UNION ALL
    SELECT 'delivery', coalesce(timezone('UTC', max(modified_at))::DATE, DATE '2025-11-12') FROM feed_files
)
