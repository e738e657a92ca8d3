SELECT
    entity_code, wait_time_type, to_timestamp(round(floor(epoch(observed_at) / 60) / 15) * 900) AS slot_at,
    count(*) AS n_readings, avg(wait_time_minutes) AS mean_wait, max(wait_time_minutes) AS max_wait
FROM (SELECT DISTINCT * FROM valid_readings WHERE source = 'arrivals' AND wait_time_minutes < 8888)
GROUP BY ALL
