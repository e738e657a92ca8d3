-- The stored forecasts of listed entities, with the profile and the slot's wall time.
SELECT *, timezone(time_zone, meta_observed_at) AS wall
FROM stored_forecasts JOIN entity_profiles ON entity_code = id_entity_code
