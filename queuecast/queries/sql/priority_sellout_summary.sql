WITH readings AS (
    SELECT *, observed_wait_time = 8888 AS sold_out, row_number() OVER (
        PARTITION BY entity_code, park_date, observed_wait_time ORDER BY mins_since_6am
    ) = 1 AS is_first
    FROM clean_observations JOIN run_calendar USING (park_date)
    WHERE wait_time_type = 'PRIORITY' AND observed_wait_time IS NOT NULL
)
SELECT
    entity_code, season,
    count(*) AS n_obs,
    100 * avg(sold_out::INT) AS sold_out_pct,
    count(DISTINCT park_date) AS n_days,
    count(DISTINCT park_date) FILTER (sold_out) AS n_sellout_days,
    median(mins_since_6am) FILTER (sold_out AND is_first) AS median_sellout_mins,
    avg(observed_wait_time) FILTER (observed_wait_time < 8888) AS mean_return_minutes
FROM readings
GROUP BY ALL
