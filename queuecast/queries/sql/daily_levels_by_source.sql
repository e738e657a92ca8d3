-- The graded midday averages of the fact, of the deliveries, and of both together.
WITH averages AS (
    SELECT
        source, entity_code, park_date AS id_park_day_id, count(*) AS n_obs,
        round_even(avg(observed_wait_time::DOUBLE) * 10, 0) / 10 AS avg_posted_11am_to_5pm
    FROM observations_by_source
    WHERE wait_time_type = 'POSTED' AND observed_wait_time IS NOT NULL AND mins_since_6am BETWEEN 300 AND 660
    GROUP BY ALL
)
SELECT averages.*, CASE
    WHEN bounds IS NOT NULL THEN coalesce(list_position([avg_posted_11am_to_5pm <= b FOR b IN bounds], true), 10)
END AS crowd_level
FROM averages LEFT JOIN latest_bounds USING (entity_code)
