SELECT
    park_code, wait_time_type, (park_day_id - model_run_date)::INT AS lead_days,
    count(*) AS n_obs,
    count(DISTINCT entity_code) AS n_entities,
    avg(abs_error) AS mae,
    avg(predicted_wait_time::BIGINT - wait_time_minutes) AS bias,
    count(*) FILTER (abs_error <= 10) / count(*) AS within_10_share
FROM forecast_error_pairs JOIN entity_profiles USING (entity_code)
GROUP BY ALL
