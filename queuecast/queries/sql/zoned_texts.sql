-- Every readable time text of the input tables, with its instant and its offset.
WITH texts AS (
    SELECT observed_at AS text FROM wait_facts
    UNION SELECT observed_at FROM wait_arrivals
    UNION SELECT unnest([event_opening_time, event_closing_time]) FROM event_days
    UNION SELECT unnest([opening_time, opening_time_with_emh, closing_time, closing_time_with_emh_or_party])
    FROM park_hours
),
parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)T(\d\d):([0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):?([0-5]\d))$',
        ['date', 'hour', 'rest', 'fraction', 'sign', 'hours', 'minutes']
    ))
    FROM texts
),
typed AS (
    SELECT
        text,
        try_cast(date || ' ' || hour || ':' || rest || '.' || rpad(fraction, 3, '0') AS TIMESTAMP) AS wall,
        coalesce(try_cast(sign || hours AS INT) * 60 + try_cast(sign || minutes AS INT), 0) AS offset_minutes
    FROM parts
    WHERE date >= '0001' AND hour <= '23'
)
SELECT text, timezone('UTC', wall - to_minutes(offset_minutes)) AS instant, offset_minutes
FROM typed
WHERE wall IS NOT NULL AND abs(offset_minutes) <= 18 * 60
