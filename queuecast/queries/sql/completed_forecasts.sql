SELECT *, false AS is_derived FROM rounded_scores
UNION ALL
SELECT * REPLACE (
    'ACTUAL' AS meta_wait_time_type, round_even(predicted_wait_time * 0.78::DOUBLE, 0)::INT AS predicted_wait_time
), true
FROM rounded_scores r
WHERE r.meta_wait_time_type = 'POSTED'
    AND id_entity_code NOT IN (SELECT id_entity_code FROM rounded_scores WHERE meta_wait_time_type = 'ACTUAL')
UNION ALL
SELECT * EXCLUDE on_sign REPLACE (
    'POSTED' AS meta_wait_time_type, if(on_sign = 100, 105, on_sign) AS predicted_wait_time
), true
FROM (SELECT *, (ceil(predicted_wait_time / 0.78::DOUBLE / 5) * 5)::INT AS on_sign FROM rounded_scores) r
WHERE r.meta_wait_time_type = 'ACTUAL'
    AND id_entity_code NOT IN (SELECT id_entity_code FROM rounded_scores WHERE meta_wait_time_type = 'POSTED')
