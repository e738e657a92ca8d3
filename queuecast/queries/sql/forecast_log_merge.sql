SELECT * EXCLUDE (meta_park_code, is_new)
FROM (
    SELECT *, DATE '2025-11-12' AS model_run_date, true AS is_new
    FROM (SELECT * EXCLUDE is_derived FROM completed_forecasts)
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM stored_forecasts
)
QUALIFY row_number() OVER (
    PARTITION BY id_entity_code, meta_wait_time_type, meta_observed_at ORDER BY model_run_date DESC, is_new
) = 1
