WITH judged AS (
    SELECT source_file, (epoch_us(delivered_at) - epoch_us(instant)) / 3600000000 AS lag, EXISTS (
        SELECT 1 FROM wait_facts f
        WHERE f.entity_code IS NOT DISTINCT FROM a.entity_code
            AND f.observed_at IS NOT DISTINCT FROM a.observed_at
            AND f.wait_time_minutes IS NOT DISTINCT FROM a.wait_time_minutes
            AND f.wait_time_type IS NOT DISTINCT FROM a.wait_time_type
    ) AS is_loaded
    FROM wait_arrivals a LEFT JOIN zoned_texts ON text = a.observed_at
)
SELECT
    source_file,
    count(*) AS n_rows,
    count(*) FILTER (is_loaded) AS n_already_loaded,
    count(*) FILTER (lag IS NULL) AS n_bad_time,
    count(*) FILTER (lag > 48) AS n_late,
    median(lag) AS median_lag_hours,
    max(lag) AS max_lag_hours
FROM judged
GROUP BY ALL
