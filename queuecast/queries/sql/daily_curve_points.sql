WITH points AS (
    SELECT
        entity_code, park_date AS plot_day, wait_time_type, 'observed' AS curve, observed_at AS point_at,
        mins_since_6am AS x, observed_wait_time AS y
    FROM clean_observations
    WHERE wait_time_type <> 'PRIORITY' OR observed_wait_time < 8000
    UNION ALL
    SELECT
        entity_code, id_park_day_id, meta_wait_time_type, 'predicted', meta_observed_at,
        ((hour(wall) + 18) % 24 * 60 + minute(wall))::INT, predicted_wait_time
    FROM profiled_forecasts
    WHERE list_contains(string_split(wait_time_types, ','), meta_wait_time_type)
)
SELECT *, max(x) OVER entity AS x_max, 1.1::DOUBLE * greatest(1, max(y) OVER entity) AS y_max
FROM points SEMI JOIN curve_day_choice USING (entity_code, plot_day)
WHERE y IS NOT NULL
WINDOW entity AS (PARTITION BY entity_code)
