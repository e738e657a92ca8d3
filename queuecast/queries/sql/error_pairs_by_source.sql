-- The observations of the fact and of the deliveries, each with the forecast of its nearest slot.
SELECT
    source, entity_code, wait_time_type, observed_at, meta_observed_at AS slot_at, park_date AS park_day_id,
    mins_since_6am, observed_wait_time AS wait_time_minutes, predicted_wait_time, model_run_date,
    abs(predicted_wait_time::BIGINT - observed_wait_time) AS abs_error,
    abs_error / nullif(observed_wait_time, 0) AS rel_error
FROM observations_by_source
JOIN stored_forecasts ON id_entity_code = entity_code AND meta_wait_time_type = wait_time_type
    AND meta_observed_at = to_timestamp(round(floor(epoch(observed_at) / 60) / 15) * 900)
WHERE observed_wait_time < 8888 AND predicted_wait_time IS NOT NULL
