SELECT
    park_code,
    crowd_level AS published_level,
    coalesce(list_position([o.avg_posted_11am_to_5pm <= b FOR b IN bounds], true), 10) AS observed_level,
    count(*) AS n_days,
    count(*) / sum(count(*)) OVER (PARTITION BY park_code, crowd_level) AS share
FROM calendar_point_in_time
JOIN calendar_bounds USING (entity_code, id_park_day_id, effective_date)
JOIN observed_daily_averages o USING (entity_code, id_park_day_id)
JOIN entity_profiles USING (entity_code)
WHERE crowd_level IS NOT NULL AND bounds IS NOT NULL
GROUP BY 1, 2, 3
