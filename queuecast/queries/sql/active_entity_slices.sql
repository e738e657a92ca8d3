SELECT
    r.entity_code, count(*) AS n_rows, count(wait_time_minutes) AS n_waits, sum(wait_time_minutes)::BIGINT AS wait_sum
FROM wait_facts f JOIN latest_observation_report r ON r.entity_code = upper(f.entity_code)
WHERE latest_observation_date >= DATE '2025-11-09'
GROUP BY ALL
