-- Easter by Gauss's rule with the constants for 1900-2099, whose two exceptions fall in 2049 and 2076.
WITH dated AS (
    SELECT
        basis,
        park_date,
        year(park_date) AS y,
        (19 * (y % 19) + 24) % 30 AS moon,
        moon + (2 * (y % 4) + 4 * (y % 7) + 6 * moon + 5) % 7 - if(y IN (2049, 2076), 7, 0) AS after_march_22,
        make_date(y, 3, 22) + after_march_22::INT AS easter,
        strftime(park_date, '%b %a ') || (day(park_date) + 6) // 7 AS nth_weekday
    FROM calendar_dates
),
rules(rule, code, name) AS (VALUES
    ('01-01', 'NYD', 'New Year''s Day'),
    ('Jan Mon 3', 'MLK', 'Martin Luther King Jr. Day'),
    ('Feb Mon 3', 'PRS', 'Presidents'' Day'),
    ('Feb Mon 3, Easter -48', 'PMP', 'Presidents'' Day / Mardi Gras (Presidents'' Day)'),
    ('day after Feb Mon 3, Easter -47', 'PMM', 'Presidents'' Day / Mardi Gras (Mardi Gras)'),
    ('Easter -47', 'MGR', 'Mardi Gras'),
    ('Easter -46', 'ASH', 'Ash Wednesday'),
    ('Easter -2', 'GFR', 'Good Friday'),
    ('Easter -1', 'EST', 'Easter Saturday'),
    ('Easter 0', 'ESS', 'Easter Sunday'),
    ('Easter 1', 'ESM', 'Easter Monday'),
    ('May Mon last', 'MEM', 'Memorial Day'),
    ('07-04', 'IND', 'Independence Day'),
    ('Sep Mon 1', 'LAB', 'Labor Day'),
    ('Oct Mon 2', 'COL', 'Columbus Day'),
    ('10-31', 'HAL', 'Halloween'),
    ('Nov 2-8 Tue-Sat', 'NJC', 'Jersey Week'),
    ('11-11', 'VET', 'Veterans Day'),
    ('Nov Thu 4', 'THK', 'Thanksgiving'),
    ('12-24', 'CME', 'Christmas Eve'),
    ('12-25', 'CMD', 'Christmas Day'),
    ('12-26', 'BOX', 'Boxing Day'),
    ('12-31', 'NYE', 'New Year''s Eve')
)
SELECT basis, park_date, easter, coalesce(code, 'NONE') AS holidaycode, coalesce(name, 'None') AS holidayname
FROM dated LEFT JOIN rules ON list_contains(CASE
    WHEN nth_weekday = 'Feb Mon 3' AND park_date = easter - 48 THEN ['Feb Mon 3, Easter -48']
    WHEN strftime(park_date - 1, '%m-%d') BETWEEN '02-15' AND '02-21' AND park_date = easter - 47
        THEN ['day after Feb Mon 3, Easter -47']
    WHEN nth_weekday LIKE 'May Mon%' AND month(park_date + 7) = 6 THEN ['May Mon last']
    WHEN month(park_date) = 11 AND day(park_date) BETWEEN 2 AND 8 AND isodow(park_date) BETWEEN 2 AND 6
        THEN ['Nov 2-8 Tue-Sat']
    ELSE [strftime(park_date, '%m-%d'), nth_weekday, 'Easter ' || (park_date - easter)]
END, rule)
