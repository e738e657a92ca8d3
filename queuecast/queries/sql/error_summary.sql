SELECT
    entity_code, wait_time_type, count(*) AS n_obs, avg(wait_time_minutes) AS wait_time_mean,
    avg(predicted_wait_time) AS predicted_mean, avg(abs_error) AS mae, avg(rel_error) AS mre
FROM forecast_error_pairs
GROUP BY ALL
