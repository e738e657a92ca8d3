SELECT
    entity_code, id_park_day_id, count(predicted_wait_time) AS n_slots,
    round_even(avg(predicted_wait_time::DOUBLE) * 10, 0) / 10 AS avg_posted_11am_to_5pm
FROM profiled_forecasts
WHERE queue_type = 'standby' AND meta_wait_time_type = 'POSTED' AND hour(wall) BETWEEN 11 AND 17
GROUP BY ALL
