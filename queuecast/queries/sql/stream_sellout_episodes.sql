WITH instants AS (
    SELECT DISTINCT entity_code, observed_at
    FROM valid_readings
    WHERE source = 'arrivals' AND wait_time_type = 'PRIORITY' AND wait_time_minutes = 8888
),
starts AS (
    SELECT entity_code, observed_at AS started_at
    FROM instants
    QUALIFY (lag(observed_at) OVER (PARTITION BY entity_code ORDER BY observed_at) >= observed_at - INTERVAL 60 MINUTE)
        IS NOT TRUE
)
SELECT i.entity_code, started_at, max(observed_at) AS ended_at, count(*) AS n_readings
FROM instants i ASOF JOIN starts s ON s.entity_code = i.entity_code AND observed_at >= started_at
GROUP BY ALL
