SELECT
    entity_code, observed_at AS raw_text, instant AS observed_at, offset_minutes,
    CASE WHEN instant IS NOT NULL THEN 'ok' WHEN f.observed_at <> '' THEN 'rejected' ELSE 'missing' END AS status
FROM wait_facts f LEFT JOIN zoned_texts ON text = f.observed_at
