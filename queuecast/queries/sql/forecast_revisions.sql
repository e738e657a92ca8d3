WITH changes AS (
    SELECT n.*, n.predicted_wait_time::BIGINT - s.predicted_wait_time AS change
    FROM completed_forecasts n
    LEFT JOIN stored_forecasts s USING (id_entity_code, meta_wait_time_type, meta_observed_at)
)
SELECT
    id_entity_code, meta_wait_time_type, id_park_day_id,
    count(*) AS n_slots, count(change) AS n_compared, count(*) FILTER (change <> 0) AS n_changed,
    avg(change) AS mean_change, max(abs(change)) AS max_abs_change
FROM changes
GROUP BY ALL
