WITH days AS (
    SELECT entity_code, season, event_code, avg_posted_11am_to_5pm AS wait
    FROM observed_daily_averages
    JOIN entity_profiles USING (entity_code)
    JOIN run_calendar ON park_date = id_park_day_id
    LEFT JOIN (SELECT DISTINCT date, property, event_code FROM dim_events)
        ON date = park_date AND property = property_code
),
baselines AS (SELECT entity_code, season, avg(wait) AS baseline FROM days WHERE event_code IS NULL GROUP BY ALL)
SELECT entity_code, event_code, count(*) AS n_days, avg(wait) AS event_mean, avg(baseline) AS baseline_mean
FROM days JOIN baselines USING (entity_code, season)
WHERE event_code IS NOT NULL
GROUP BY ALL
