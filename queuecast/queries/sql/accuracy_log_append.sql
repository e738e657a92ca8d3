SELECT
    entity_code, wait_time_type, summary_date, count(*) AS n_obs,
    round_even(avg(abs_error) * 1000, 0) / 1000 AS mean_abs_error
FROM forecast_error_pairs
JOIN (VALUES (DATE '2025-11-10'), (DATE '2025-11-11'), (DATE '2025-11-12')) nights(summary_date)
    ON timezone('UTC', observed_at) < summary_date + INTERVAL 8 HOUR
GROUP BY ALL
