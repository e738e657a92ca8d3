SELECT
    entity_code, id_park_day_id,
    row_number() OVER (day ORDER BY predicted_wait_time, meta_observed_at)::INT AS slot_rank,
    meta_observed_at AS slot_at,
    predicted_wait_time,
    max(predicted_wait_time::BIGINT) OVER day - predicted_wait_time AS minutes_saved
FROM profiled_forecasts f JOIN donor_park_hours h ON h.park_code = f.park_code AND park_date = id_park_day_id
WHERE queue_type = 'standby' AND meta_wait_time_type = 'POSTED' AND predicted_wait_time IS NOT NULL
    AND id_park_day_id >= DATE '2025-11-12' AND meta_observed_at >= opening_time AND meta_observed_at < closing_time
WINDOW day AS (PARTITION BY entity_code, id_park_day_id)
QUALIFY slot_rank <= 3
