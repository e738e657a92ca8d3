WITH scoped AS (
    SELECT
        o.*, season_year,
        unnest(['entity', 'park', 'property', 'all']) AS scope,
        unnest([entity_code, o.park_code, property_code, 'ALL']) AS scope_code
    FROM clean_observations o JOIN entity_profiles USING (entity_code) JOIN run_calendar USING (park_date)
    WHERE observed_wait_time < 8888
)
SELECT
    scope, scope_code, wait_time_type, season_year,
    count(*) AS n_obs, count(DISTINCT entity_code) AS n_entities, count(DISTINCT park_date) AS n_days,
    avg(observed_wait_time) AS mean_wait, median(observed_wait_time) AS median_wait
FROM scoped
GROUP BY ALL
