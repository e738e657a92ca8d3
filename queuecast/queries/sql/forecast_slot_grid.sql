WITH days AS (
    SELECT park_code, time_zone, unnest(generate_series(
        now::DATE + (hour(now) >= 6)::INT, now::DATE - 1 + INTERVAL 2 YEAR, INTERVAL 1 DAY
    )) AS midnight
    FROM (SELECT *, timezone(time_zone, TIMESTAMPTZ '2025-11-12 08:00:00+00') AS now FROM parks)
),
slots AS (
    SELECT *, unnest(generate_series(
        timezone(time_zone, midnight + INTERVAL 6 HOUR), timezone(time_zone, midnight + INTERVAL 27 HOUR),
        INTERVAL 15 MINUTE
    )) AS slot_at
    FROM days
)
SELECT park_code, slot_at, midnight::DATE AS park_date, timezone(time_zone, slot_at) AS local_time FROM slots
