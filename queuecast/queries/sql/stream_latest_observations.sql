SELECT
    entity_code,
    max(observed_at) AS latest_observed_at,
    arg_max(local_time, observed_at)::DATE AS latest_observation_date,
    latest_observation_date >= DATE '2025-11-09' AS is_active,
    max(observed_at) IS DISTINCT FROM max(observed_at) FILTER (source = 'facts') AS was_advanced
FROM timed_readings
GROUP BY entity_code
