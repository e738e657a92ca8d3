SELECT basis, park_date, upper(CASE
    WHEN holidaycode = 'PMP' THEN 'PRESIDENTS_DAY_WITH_MARDI_GRAS'
    WHEN holidaycode = 'PMM' THEN 'MARDI_GRAS_WITH_PRESIDENTS_DAY'
    WHEN holidaycode = 'MLK' THEN 'MARTIN_LUTHER_KING_DAY'
    WHEN holidaycode = 'NJC' THEN strftime(park_date, 'JERSEY_WEEK_%a')
    WHEN holidaycode <> 'NONE' THEN replace(replace(holidayname, '''', ''), ' ', '_')
    WHEN strftime(park_date, '%m-%d') BETWEEN '12-27' AND '12-30' THEN strftime(park_date, 'DEC%d')
    ELSE concat(
        CASE WHEN month(park_date) IN (3, 4) THEN if(park_date < easter - 2, 'BEFORE_EASTER_', 'AFTER_EASTER_') END,
        strftime(park_date, '%b_WEEK'),
        ['1', '2', '3', '4OR5', '4OR5'][(day(park_date) + 6) // 7],
        strftime(park_date, '_%a')
    )
END) AS date_group_id
FROM calendar_holidays
