SELECT
    entity_code, wait_time_type, park_date,
    count(*) AS n_obs,
    greatest(ceil((epoch_ms(closing_time) - epoch_ms(opening_time)) / 3600000), 0)::BIGINT AS n_open_hours,
    count(DISTINCT (epoch_ms(observed_at) - epoch_ms(opening_time)) // 3600000)
        FILTER (observed_at >= opening_time AND observed_at < closing_time) AS n_covered_hours,
    count(*) FILTER (observed_at NOT BETWEEN opening_time_with_emh AND closing_time_with_emh_or_party)
        AS n_outside_hours,
    source AS hours_source
FROM clean_observations
JOIN donor_park_hours USING (park_code, park_date)
JOIN hours_provenance USING (park_code, park_date)
WHERE observed_wait_time IS NOT NULL
GROUP BY ALL
