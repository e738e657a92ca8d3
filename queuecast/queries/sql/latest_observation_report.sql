SELECT
    entity_code,
    max(observed_at) AS latest_observed_at,
    arg_max(local_time, observed_at)::DATE AS latest_observation_date
FROM timed_readings
WHERE source = 'facts'
GROUP BY ALL
