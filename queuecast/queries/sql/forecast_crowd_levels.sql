SELECT entity_code, id_park_day_id, avg_posted_11am_to_5pm, effective_date, CASE
    WHEN bounds IS NOT NULL AND avg_posted_11am_to_5pm IS NOT NULL
    THEN coalesce(list_position([avg_posted_11am_to_5pm <= b FOR b IN bounds], true), 10)
END AS crowd_level
FROM forecast_daily_averages JOIN latest_bounds USING (entity_code)
