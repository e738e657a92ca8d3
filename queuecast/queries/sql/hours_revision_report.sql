WITH versions AS (
    SELECT
        park_code, hours_date AS park_date, a.instant AS opening_time, c.instant AS closing_time,
        (b.instant, d.instant) AS extended_times, (emh_morning, emh_evening) AS flags,
        row_number() OVER (PARTITION BY park_code, hours_date ORDER BY row_no) AS version,
        count(*) OVER (PARTITION BY park_code, hours_date) AS n_versions
    FROM park_hours h
    JOIN parks ON park_code = upper(park)
    JOIN zoned_texts a ON a.text = h.opening_time
    JOIN zoned_texts b ON b.text = h.opening_time_with_emh
    JOIN zoned_texts c ON c.text = h.closing_time
    JOIN zoned_texts d ON d.text = h.closing_time_with_emh_or_party
    WHERE hours_date IS NOT NULL AND emh_morning IS NOT NULL AND emh_evening IS NOT NULL
),
learned AS (
    SELECT park_code, park_date, count(DISTINCT (entity_code, wait_time_type)) AS n_series, count(*) AS n_observations
    FROM clean_observations
    WHERE observed_wait_time BETWEEN -100 AND 7000
    GROUP BY ALL
)
SELECT
    park_code, park_date, latest.n_versions, latest.opening_time, latest.closing_time,
    (epoch_ms(latest.opening_time) - epoch_ms(earliest.opening_time)) / 60000 AS opening_shift_minutes,
    (epoch_ms(latest.closing_time) - epoch_ms(earliest.closing_time)) / 60000 AS closing_shift_minutes,
    latest.extended_times <> earliest.extended_times OR latest.flags <> earliest.flags AS extended_hours_changed,
    coalesce(n_series, 0) AS n_series, coalesce(n_observations, 0) AS n_observations
FROM versions earliest JOIN versions latest USING (park_code, park_date) LEFT JOIN learned USING (park_code, park_date)
WHERE earliest.version = 1 AND latest.version = latest.n_versions
    AND (opening_shift_minutes <> 0 OR closing_shift_minutes <> 0 OR extended_hours_changed)
