WITH compared AS (
    SELECT
        a.*,
        b.park_date IS NULL AS added,
        NOT added AND a.observed_wait_time IS DISTINCT FROM b.observed_wait_time AS changed
    FROM observations_by_source a LEFT JOIN clean_observations b USING (entity_code, wait_time_type, observed_at)
    WHERE source = 'both'
)
SELECT
    entity_code, wait_time_type,
    count(*) FILTER (NOT added) AS n_before,
    count(*) FILTER (added) AS n_added,
    count(*) FILTER (changed) AS n_changed,
    n_added + n_changed > 0 AS needs_retraining,
    min(park_date) FILTER (added OR changed) AS first_affected_day
FROM compared
GROUP BY entity_code, wait_time_type
