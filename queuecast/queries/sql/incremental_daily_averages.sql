SELECT entity_code, id_park_day_id, a.n_obs, a.avg_posted_11am_to_5pm, CASE
    WHEN b.n_obs IS NULL THEN 'inserted'
    WHEN a.n_obs = b.n_obs AND a.avg_posted_11am_to_5pm = b.avg_posted_11am_to_5pm THEN 'unchanged'
    ELSE 'updated'
END AS change_kind
FROM daily_levels_by_source a LEFT JOIN observed_daily_averages b USING (entity_code, id_park_day_id)
WHERE source = 'both'
