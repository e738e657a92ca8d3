WITH days AS (
    SELECT
        id_entity_code, meta_wait_time_type, time_zone,
        unnest(generate_series(min(id_park_day_id), max(id_park_day_id), INTERVAL 1 DAY)) AS midnight
    FROM stored_forecasts JOIN entity_profiles ON entity_code = id_entity_code
    GROUP BY id_entity_code, meta_wait_time_type, time_zone
),
expected AS (
    SELECT *, unnest(generate_series(
        timezone(time_zone, midnight + INTERVAL 6 HOUR), timezone(time_zone, midnight + INTERVAL 27 HOUR),
        INTERVAL 15 MINUTE
    )) AS meta_observed_at
    FROM days
)
SELECT
    id_entity_code, meta_wait_time_type, midnight::DATE AS id_park_day_id,
    count(*) AS n_expected,
    count(*) - count(model_name) AS n_missing,
    count(model_name) - count(predicted_wait_time) AS n_null
FROM expected LEFT JOIN stored_forecasts USING (id_entity_code, meta_wait_time_type, meta_observed_at)
GROUP BY ALL
HAVING n_missing + n_null > 0
