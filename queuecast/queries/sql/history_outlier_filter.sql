SELECT entity_code, wait_time_type, observed_at, observed_wait_time, CASE
    WHEN observed_wait_time < 0 THEN 'too_low' WHEN observed_wait_time = 8888 THEN 'sold_out' ELSE 'too_high'
END AS reason
FROM clean_observations
WHERE observed_wait_time NOT BETWEEN -100 AND 1000
