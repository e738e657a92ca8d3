WITH series AS (
    SELECT entity_code, park_code, unnest(string_split(wait_time_types, ',')) AS wait_time_type
    FROM entity_profiles SEMI JOIN active_entity_slices USING (entity_code)
),
slots AS (
    SELECT entity_code, wait_time_type, slot_at AS observed_at, true AS on_grid
    FROM series JOIN forecast_slot_grid USING (park_code)
),
observed AS (SELECT * FROM clean_observations SEMI JOIN series USING (entity_code))
SELECT
    entity_code, wait_time_type, observed_at, observed_wait_time,
    on_grid IS TRUE AND observed_wait_time IS NULL AS is_placeholder
FROM observed FULL JOIN slots USING (entity_code, wait_time_type, observed_at)
