WITH observed AS (
    SELECT entity_code, park_date AS day, true AS is_observed
    FROM clean_observations
    WHERE (wait_time_type = 'POSTED' AND observed_wait_time IS NOT NULL)
        OR (wait_time_type = 'PRIORITY' AND observed_wait_time < 8000)
    GROUP BY entity_code, park_date
    HAVING count(*) >= 10
),
forecast AS (
    SELECT entity_code, id_park_day_id AS day, true AS is_forecast
    FROM profiled_forecasts
    WHERE meta_wait_time_type = split_part(wait_time_types, ',', 1)
    GROUP BY entity_code, id_park_day_id
    HAVING count(*) >= 10
),
days AS (SELECT *, is_observed AND is_forecast AS is_common FROM observed FULL JOIN forecast USING (entity_code, day))
SELECT
    entity_code,
    coalesce(max(day) FILTER (is_common), max(day) FILTER (is_observed), max(day)) AS plot_day,
    CASE
        WHEN bool_or(is_common) THEN 'ok'
        WHEN bool_or(is_observed) THEN 'obs_only'
        WHEN bool_or(is_forecast) THEN 'fc_only'
        ELSE 'none'
    END AS status,
    count(is_observed) AS n_observed_days,
    count(is_forecast) AS n_forecast_days,
    count(is_common) AS n_common_days
FROM entity_profiles LEFT JOIN days USING (entity_code)
GROUP BY entity_code
