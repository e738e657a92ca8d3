SELECT
    id_park_day_id AS date, entity_code, predicted_wait_time AS minutes_until_return, '' AS status_code,
    forecast_at, file_name
FROM site_rows
WHERE queue_type = 'priority' AND meta_wait_time_type = 'PRIORITY'
