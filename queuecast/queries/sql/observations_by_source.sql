-- The observations of the fact, of the deliveries, and of both together.
SELECT
    source, entity_code, wait_time_type, observed_at, min(wait_time_minutes) AS observed_wait_time,
    park_code, local_time, park_date, mins_since_6am
FROM (SELECT * FROM valid_readings UNION ALL SELECT * REPLACE ('both' AS source) FROM valid_readings)
GROUP BY ALL
