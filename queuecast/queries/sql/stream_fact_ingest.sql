SELECT entity_code, observed_at, wait_time_minutes, wait_time_type
FROM wait_arrivals JOIN zoned_texts ON text = observed_at
WHERE entity_code IS NOT NULL
EXCEPT
SELECT * FROM wait_facts
