WITH rules(rank, season, codes, days_before, days_after) AS (VALUES
    (1, 'MLK_JR_DAY', ['MLK'], 3, 2),
    (2, 'PRESIDENTS_DAY', ['PRS', 'PMP', 'PMM'], 3, 2),
    (3, 'MARDI_GRAS', ['MGR'], 3, 2),
    (4, 'MEMORIAL_DAY', ['MEM'], 3, 2),
    (5, 'LABOR_DAY', ['LAB'], 3, 2),
    (6, 'THANKSGIVING', ['THK'], 1, 1),
    (7, 'CHRISTMAS', ['CME', 'CMD', 'BOX', 'NYE', 'NYD'], 1, 1),
    (8, 'EASTER', ['GFR', 'EST', 'ESS', 'ESM'], 1, 1),
    (9, 'JERSEY_WEEK', ['NJC'], 1, 1),
    (10, 'HALLOWEEN', ['HAL'], 1, 1),
    (11, 'VETERANS_DAY', ['VET'], 1, 1),
    (12, 'COLUMBUS_DAY', ['COL'], 1, 1)
),
carried AS (
    SELECT basis, park_date + shift::INT AS park_date, arg_min(season, rank) AS season
    FROM calendar_holidays
    JOIN rules ON list_contains(codes, holidaycode)
    JOIN range(-3, 3) shifts(shift) ON shift BETWEEN -days_before AND days_after
    GROUP BY ALL
),
plain AS (
    SELECT basis, park_date, CASE
        WHEN strftime(park_date, '%m-%d') >= '12-27' OR dayofyear(park_date) = 1 THEN 'CHRISTMAS_PEAK'
        WHEN carried.season IS NOT NULL THEN carried.season
        WHEN month(park_date) IN (3, 4) THEN if(park_date < easter, 'BEFORE_EASTER', 'AFTER_EASTER')
        WHEN month(park_date) = 5 THEN 'SPRING'
        WHEN month(park_date) IN (6, 7, 8) THEN 'SUMMER'
        WHEN month(park_date) IN (9, 10, 11) THEN 'AUTUMN'
        ELSE 'WINTER'
    END AS season
    FROM calendar_holidays LEFT JOIN carried USING (basis, park_date)
),
combined AS (
    SELECT DISTINCT p.basis, p.park_date + unnest(range(-3, 4))::INT AS park_date, true AS is_combined
    FROM plain p JOIN plain m ON p.basis = m.basis AND abs(p.park_date - m.park_date) <= 3
    WHERE p.season = 'PRESIDENTS_DAY' AND m.season = 'MARDI_GRAS'
)
SELECT
    basis,
    park_date,
    name AS season,
    name || '_' || (year(park_date) - (name LIKE 'CHRISTMAS%' AND month(park_date) = 1)::INT) AS season_year
FROM (
    SELECT basis, park_date, if(is_combined, 'PRESIDENTS_DAY_MARDI_GRAS', season) AS name
    FROM plain LEFT JOIN combined USING (basis, park_date)
)
