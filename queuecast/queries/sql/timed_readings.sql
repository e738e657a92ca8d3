-- The readings of the fact and of the pending deliveries that have a readable time and a known park.
SELECT
    source, upper(r.entity_code) AS entity_code, wait_time_type, instant AS observed_at, wait_time_minutes, park_code,
    timezone(time_zone, instant) AS local_time,
    (local_time - INTERVAL 6 HOUR)::DATE AS park_date,
    ((hour(local_time) + 18) % 24 * 60 + minute(local_time))::INT AS mins_since_6am
FROM (SELECT 'facts' AS source, * FROM wait_facts UNION ALL BY NAME SELECT 'arrivals' AS source, * FROM wait_arrivals) r
JOIN zoned_texts ON text = r.observed_at
JOIN parks ON park_code = regexp_replace(upper(r.entity_code), '[0-9]', '', 'g')
