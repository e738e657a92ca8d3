SELECT
    p.id_park_day_id AS date, entity_code, p.predicted_wait_time AS posted_time, a.predicted_wait_time AS actual_time,
    '' AS status_code, p.forecast_at, p.file_name
FROM site_rows p JOIN site_rows a USING (entity_code, meta_observed_at)
WHERE p.queue_type = 'standby' AND p.meta_wait_time_type = 'POSTED' AND a.meta_wait_time_type = 'ACTUAL'
