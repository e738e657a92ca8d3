WITH classed AS (SELECT *, isodow(id_park_day_id) AS weekday FROM feature_uses),
fine AS (
    SELECT entity_code, wait_time_type, weekday, local_hour, median(target) AS fine_median
    FROM classed WHERE use = 'train' GROUP BY ALL
),
coarse AS (
    SELECT entity_code, wait_time_type, median(target) AS series_median FROM classed WHERE use = 'train' GROUP BY ALL
)
SELECT
    id_entity_code, meta_wait_time_type, meta_observed_at, id_park_day_id,
    coalesce(fine_median, series_median) AS predicted_wait_time,
    if(fine_median IS NULL, 'series', 'weekday_hour') AS basis
FROM classed
JOIN coarse USING (entity_code, wait_time_type)
LEFT JOIN fine USING (entity_code, wait_time_type, weekday, local_hour)
WHERE use = 'score'
