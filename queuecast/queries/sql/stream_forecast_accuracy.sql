SELECT
    entity_code, wait_time_type, park_day_id, count(*) AS n_obs, avg(abs_error) AS mae,
    avg(predicted_wait_time::BIGINT - wait_time_minutes) AS bias, max(abs_error) AS max_abs_error
FROM error_pairs_by_source
WHERE source = 'arrivals'
GROUP BY ALL
