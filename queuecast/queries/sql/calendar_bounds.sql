-- Each stored calendar row's thresholds as a list, or null if they cannot be used.
SELECT entity_code, id_park_day_id, effective_date, CASE
    WHEN list_count(listed) = 9 AND NOT list_contains(listed, 999) THEN listed
END AS bounds
FROM (
    SELECT *, [cl1_max, cl2_max, cl3_max, cl4_max, cl5_max, cl6_max, cl7_max, cl8_max, cl9_max] AS listed
    FROM stored_calendar
)
