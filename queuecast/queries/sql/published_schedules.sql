-- Each published day's four local times of day, and whether it may lend them to other days.
SELECT
    park_code, park_date, date_group_id, emh_morning, emh_evening,
    [
        timezone(time_zone, t)::TIME
        FOR t IN [opening_time, opening_time_with_emh, closing_time, closing_time_with_emh_or_party]
    ] AS times,
    hour(times[1]) >= 8 AND hour(times[3]) NOT BETWEEN 14 AND 17 AS is_valid_donor
FROM dim_park_hours JOIN parks USING (park_code) LEFT JOIN run_calendar USING (park_date)
