SELECT
    *,
    date_diff('minute', timezone('UTC', meta_observed_at), wall) AS ahead,
    strftime(wall, '%Y-%m-%dT%H:%M:%S') || printf('%+03d:%02d', ahead // 60, abs(ahead) % 60) AS forecast_at,
    'forecast_' || lower(entity_code) || strftime(id_park_day_id, '_%m_%Y.csv') AS file_name
FROM profiled_forecasts
