WITH errors AS (
    SELECT
        *, (mins_since_6am // 60 + 6) % 24 AS hour,
        count(*) OVER (PARTITION BY entity_code, wait_time_type, abs_error) AS frequency
    FROM forecast_error_pairs
)
SELECT
    entity_code, wait_time_type,
    count(*) AS n_obs,
    round_even(avg(abs_error) * 1000, 0) / 1000 AS mean_abs_error,
    round_even(median(abs_error) * 1000, 0) / 1000 AS median_abs_error,
    first(abs_error ORDER BY frequency DESC, abs_error DESC) AS mode_abs_error,
    round_even(quantile_cont(abs_error, 0.25) * 1000, 0) / 1000 AS p25_abs_error,
    round_even(quantile_cont(abs_error, 0.75) * 1000, 0) / 1000 AS p75_abs_error,
    round_even(quantile_cont(abs_error, 0.95) * 1000, 0) / 1000 AS p95_abs_error,
    round_even(stddev_samp(abs_error) * 1000, 0) / 1000 AS stddev_abs_error,
    max(abs_error) AS max_abs_error,
    min(abs_error) AS min_abs_error,
    round_even(avg(abs_error) FILTER (hour = 6) * 10, 0) / 10 AS hour_6am,
    round_even(avg(abs_error) FILTER (hour = 7) * 10, 0) / 10 AS hour_7am,
    round_even(avg(abs_error) FILTER (hour = 8) * 10, 0) / 10 AS hour_8am,
    round_even(avg(abs_error) FILTER (hour = 9) * 10, 0) / 10 AS hour_9am,
    round_even(avg(abs_error) FILTER (hour = 10) * 10, 0) / 10 AS hour_10am,
    round_even(avg(abs_error) FILTER (hour = 11) * 10, 0) / 10 AS hour_11am,
    round_even(avg(abs_error) FILTER (hour = 12) * 10, 0) / 10 AS hour_12pm,
    round_even(avg(abs_error) FILTER (hour = 13) * 10, 0) / 10 AS hour_1pm,
    round_even(avg(abs_error) FILTER (hour = 14) * 10, 0) / 10 AS hour_2pm,
    round_even(avg(abs_error) FILTER (hour = 15) * 10, 0) / 10 AS hour_3pm,
    round_even(avg(abs_error) FILTER (hour = 16) * 10, 0) / 10 AS hour_4pm,
    round_even(avg(abs_error) FILTER (hour = 17) * 10, 0) / 10 AS hour_5pm,
    round_even(avg(abs_error) FILTER (hour = 18) * 10, 0) / 10 AS hour_6pm,
    round_even(avg(abs_error) FILTER (hour = 19) * 10, 0) / 10 AS hour_7pm,
    round_even(avg(abs_error) FILTER (hour = 20) * 10, 0) / 10 AS hour_8pm,
    round_even(avg(abs_error) FILTER (hour = 21) * 10, 0) / 10 AS hour_9pm,
    round_even(avg(abs_error) FILTER (hour = 22) * 10, 0) / 10 AS hour_10pm,
    round_even(avg(abs_error) FILTER (hour = 23) * 10, 0) / 10 AS hour_11pm,
    round_even(avg(abs_error) FILTER (hour = 0) * 10, 0) / 10 AS hour_midnight,
    round_even(avg(abs_error) FILTER (hour = 1) * 10, 0) / 10 AS hour_1am,
    round_even(avg(abs_error) FILTER (hour = 2) * 10, 0) / 10 AS hour_2am,
    round_even(avg(abs_error) FILTER (hour = 3) * 10, 0) / 10 AS hour_3am,
    round_even(avg(abs_error) FILTER (hour = 4) * 10, 0) / 10 AS hour_4am,
    round_even(avg(abs_error) FILTER (hour = 5) * 10, 0) / 10 AS hour_5am,
    DATE '2025-11-12' AS summary_date
FROM errors
GROUP BY entity_code, wait_time_type
