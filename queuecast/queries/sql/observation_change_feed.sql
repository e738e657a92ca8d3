WITH before AS (SELECT entity_code, wait_time_type, observed_at, park_date, observed_wait_time FROM clean_observations),
after AS (
    SELECT entity_code, wait_time_type, observed_at, park_date, observed_wait_time
    FROM observations_by_source
    WHERE source = 'both'
)
SELECT *, 1 AS sign FROM (SELECT * FROM after EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, -1 AS sign FROM (SELECT * FROM before EXCEPT SELECT * FROM after)
