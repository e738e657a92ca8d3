SELECT DISTINCT
    park_date AS id_park_day_id, entity_code AS id_entity_code,
    observed_at AS meta_observed_at, wait_time_type AS meta_wait_time_type,
    wait_time_minutes AS target,
    date_group_id AS pred_dategroupid, season AS pred_season, season_year AS pred_season_year,
    mins_since_6am AS pred_mins_since_6am,
    round_even((epoch_ms(observed_at) - epoch_ms(opening_time)) / 60000, 0)::INT AS pred_mins_since_park_open,
    opening_hour AS pred_park_open_hour, closing_hour AS pred_park_close_hour, hours_open AS pred_park_hours_open,
    emh_morning AS pred_emh_morning, emh_evening AS pred_emh_evening
FROM valid_readings LEFT JOIN run_calendar USING (park_date) LEFT JOIN donor_park_hours USING (park_code, park_date)
WHERE source = 'arrivals' AND wait_time_minutes IS NOT NULL
