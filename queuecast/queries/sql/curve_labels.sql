SELECT
    entity_code, plot_day, point_at, x, y,
    (x - lag(x) OVER along < 30 AND abs(y::BIGINT - lag(y) OVER along) < 5) IS NOT TRUE AS keep_label,
    y || ' # @ ' || strftime(TIMESTAMP '2000-01-01 06:00' + to_minutes(x), '%-I:%M ')
        || if(x BETWEEN 360 AND 1079, 'p.m.', 'a.m.') AS label
FROM daily_curve_points
WHERE curve = 'observed' AND wait_time_type = 'ACTUAL'
WINDOW along AS (PARTITION BY entity_code ORDER BY x, point_at)
