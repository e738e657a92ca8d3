SELECT r.*
FROM timed_readings r JOIN entity_profiles USING (entity_code)
WHERE list_contains(string_split(wait_time_types, ','), wait_time_type)
