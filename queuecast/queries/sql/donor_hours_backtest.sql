WITH minutes AS (
    SELECT
        *,
        hour(times[1]) * 60 + minute(times[1]) AS opens,
        hour(times[3]) * 60 + minute(times[3]) AS on_the_clock,
        on_the_clock + if(on_the_clock < opens, 1440, 0) AS closes
    FROM published_schedules
),
donors AS (SELECT * FROM minutes WHERE is_valid_donor)
SELECT
    t.park_code,
    year(t.park_date)::INT AS year,
    count(*) AS n_days,
    count(d.park_date) AS n_with_donor,
    count(*) FILTER (coalesce(d.opens, 540) = t.opens AND coalesce(d.closes, 1260) = t.closes) AS n_exact,
    avg(abs(coalesce(d.opens, 540) - t.opens)) AS open_mae_minutes,
    avg(abs(coalesce(d.closes, 1260) - t.closes)) AS close_mae_minutes
FROM minutes t
ASOF LEFT JOIN donors d ON d.park_code = t.park_code AND d.date_group_id = t.date_group_id AND t.park_date > d.park_date
GROUP BY ALL
