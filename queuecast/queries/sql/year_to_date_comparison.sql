WITH years AS (
    SELECT entity_code, year(id_park_day_id)::INT AS year, count(*) AS n_days, avg(avg_posted_11am_to_5pm) AS ytd_mean
    FROM observed_daily_averages JOIN run_calendar ON park_date = id_park_day_id
    WHERE dayofyear(park_date) <= dayofyear(DATE '2025-11-12')
    GROUP BY ALL
)
SELECT y.*, p.ytd_mean AS prior_ytd_mean, y.ytd_mean / nullif(p.ytd_mean, 0) AS ratio_to_prior
FROM years y LEFT JOIN years p ON p.entity_code = y.entity_code AND p.year = y.year - 1
