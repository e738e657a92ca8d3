-- Each feature row with the use that the models have for it.
SELECT f.*, entity_code, wait_time_type, ((pred_mins_since_6am // 60 + 6) % 24)::INT AS local_hour, CASE
    WHEN is_placeholder THEN 'score'
    WHEN target IS NULL THEN 'blank'
    WHEN target NOT BETWEEN -100 AND 7000 THEN 'out_of_range'
    WHEN pred_season IS NULL OR pred_park_open_hour IS NULL THEN 'incomplete'
    ELSE 'train'
END AS use
FROM feature_table f
JOIN extended_observations
    ON entity_code = id_entity_code AND wait_time_type = meta_wait_time_type AND observed_at = meta_observed_at
