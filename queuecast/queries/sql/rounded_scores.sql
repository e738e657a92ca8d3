SELECT
    id_entity_code, meta_wait_time_type, meta_observed_at, id_park_day_id,
    CASE
        WHEN score IS NULL OR isnan(score) OR abs(score) > 1e9 THEN NULL
        WHEN score < 0 THEN 0
        WHEN meta_wait_time_type <> 'POSTED' THEN round_even(score, 0)
        WHEN score > 95 AND score <= 100 THEN 105
        ELSE ceil(score / 5) * 5
    END::INT AS predicted_wait_time,
    model_name
FROM (SELECT * RENAME (predicted_wait_time AS score) FROM model_scores)
WHERE meta_wait_time_type IN ('POSTED', 'ACTUAL', 'PRIORITY')
