WITH feeds(feed, required) AS (VALUES
    ('waits', ['entity_code', 'observed_at', 'wait_time_minutes', 'wait_time_type']),
    ('entities', ['code', 'name', 'fastpass_booth', 'crowd_calendar_group', 'extinct_on', 'single_rider']),
    ('park_hours', [
        'date', 'park', 'opening_time', 'opening_time_with_emh', 'closing_time', 'closing_time_with_emh_or_party',
        'emh_morning', 'emh_evening'
    ])
),
headers AS (
    SELECT f.file_path, list_distinct([lower(name) FOR name IN coalesce(fields, [])]) AS present
    FROM feed_files f LEFT JOIN csv_lines l ON l.file_path = f.file_path AND line_no = 0
)
SELECT
    file_path,
    feed,
    coalesce(array_to_string(list_sort([n FOR n IN required IF n NOT IN present]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([n FOR n IN present IF n NOT IN required]), ','), '') AS extra_columns,
    list_has_all(present, required) AS is_loadable
FROM headers JOIN feeds ON starts_with(file_path, feed || '/')
WHERE file_path LIKE '%.csv'
