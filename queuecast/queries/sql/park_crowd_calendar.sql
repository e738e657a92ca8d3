SELECT
    park_code, id_park_day_id,
    count(*) AS n_entities,
    avg(avg_posted_11am_to_5pm) AS mean_wait,
    avg(crowd_level) AS mean_level,
    first(entity_code ORDER BY avg_posted_11am_to_5pm DESC, entity_code) AS busiest_entity,
    row_number() OVER (
        PARTITION BY park_code, year(id_park_day_id), month(id_park_day_id) ORDER BY avg(crowd_level), id_park_day_id
    )::INT AS quiet_rank
FROM calendar_point_in_time JOIN entity_profiles USING (entity_code)
WHERE queue_type = 'standby' AND is_in_calendar AND avg_posted_11am_to_5pm IS NOT NULL AND crowd_level IS NOT NULL
GROUP BY park_code, id_park_day_id
