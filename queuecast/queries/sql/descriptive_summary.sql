WITH waits AS (
    SELECT
        *, observed_wait_time AS wait, hour(local_time) AS hour,
        count(*) OVER (PARTITION BY entity_code, wait_time_type, observed_wait_time) AS frequency
    FROM clean_observations
    SEMI JOIN (SELECT * FROM training_split WHERE n_train > 0) USING (entity_code, wait_time_type)
    WHERE observed_wait_time < 8888
)
SELECT
    entity_code, wait_time_type,
    count(*) AS n_obs,
    count(DISTINCT park_date) AS n_days,
    min(observed_at) AS first_obs,
    max(observed_at) AS last_obs,
    0::DOUBLE AS missing_pct,
    round_even(100 * count(*) FILTER (wait = 0) / count(*) * 10, 0) / 10 AS zero_pct,
    round_even(avg(wait) * 10, 0) / 10 AS mean_wait,
    round_even(median(wait) * 10, 0) / 10 AS median_wait,
    first(wait ORDER BY frequency DESC, wait DESC) AS mode_wait,
    round_even(quantile_cont(wait, 0.25) * 10, 0) / 10 AS p25_wait,
    round_even(quantile_cont(wait, 0.75) * 10, 0) / 10 AS p75_wait,
    round_even(round(quantile_cont(wait, 0.95) * 10, 6), 0) / 10 AS p95_wait,
    round_even(stddev_samp(wait) * 10, 0) / 10 AS stddev_wait,
    max(wait) AS max_wait,
    min(wait) AS min_wait,
    round_even(avg(wait) FILTER (hour = 6) * 10, 0) / 10 AS hour_6am,
    round_even(avg(wait) FILTER (hour = 7) * 10, 0) / 10 AS hour_7am,
    round_even(avg(wait) FILTER (hour = 8) * 10, 0) / 10 AS hour_8am,
    round_even(avg(wait) FILTER (hour = 9) * 10, 0) / 10 AS hour_9am,
    round_even(avg(wait) FILTER (hour = 10) * 10, 0) / 10 AS hour_10am,
    round_even(avg(wait) FILTER (hour = 11) * 10, 0) / 10 AS hour_11am,
    round_even(avg(wait) FILTER (hour = 12) * 10, 0) / 10 AS hour_12pm,
    round_even(avg(wait) FILTER (hour = 13) * 10, 0) / 10 AS hour_1pm,
    round_even(avg(wait) FILTER (hour = 14) * 10, 0) / 10 AS hour_2pm,
    round_even(avg(wait) FILTER (hour = 15) * 10, 0) / 10 AS hour_3pm,
    round_even(avg(wait) FILTER (hour = 16) * 10, 0) / 10 AS hour_4pm,
    round_even(avg(wait) FILTER (hour = 17) * 10, 0) / 10 AS hour_5pm,
    round_even(avg(wait) FILTER (hour = 18) * 10, 0) / 10 AS hour_6pm,
    round_even(avg(wait) FILTER (hour = 19) * 10, 0) / 10 AS hour_7pm,
    round_even(avg(wait) FILTER (hour = 20) * 10, 0) / 10 AS hour_8pm,
    round_even(avg(wait) FILTER (hour = 21) * 10, 0) / 10 AS hour_9pm,
    round_even(avg(wait) FILTER (hour = 22) * 10, 0) / 10 AS hour_10pm,
    round_even(avg(wait) FILTER (hour = 23) * 10, 0) / 10 AS hour_11pm,
    round_even(avg(wait) FILTER (hour = 0) * 10, 0) / 10 AS hour_midnight,
    round_even(avg(wait) FILTER (hour = 1) * 10, 0) / 10 AS hour_1am,
    round_even(avg(wait) FILTER (hour = 2) * 10, 0) / 10 AS hour_2am,
    round_even(avg(wait) FILTER (hour = 3) * 10, 0) / 10 AS hour_3am,
    round_even(avg(wait) FILTER (hour = 4) * 10, 0) / 10 AS hour_4am,
    round_even(avg(wait) FILTER (hour = 5) * 10, 0) / 10 AS hour_5am,
    DATE '2025-11-12' AS summary_date
FROM waits
GROUP BY entity_code, wait_time_type
