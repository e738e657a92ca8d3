WITH raw AS (
    SELECT upper(entity_code) AS entity_code, count(*) AS n_all, count(instant) AS n_readable
    FROM wait_facts LEFT JOIN zoned_texts ON text = observed_at
    GROUP BY ALL
),
kept AS (
    SELECT entity_code, observed_at, count(*) AS n_readings, count(DISTINCT wait_time_minutes) AS n_waits
    FROM valid_readings
    WHERE source = 'facts'
    GROUP BY entity_code, wait_time_type, observed_at
)
SELECT
    entity_code,
    coalesce(n_all, 0) AS n_rows,
    coalesce(n_all - n_readable, 0) AS n_bad_time,
    coalesce(n_readable, 0) - coalesce(sum(n_readings), 0)::BIGINT AS n_wrong_type,
    coalesce(sum(n_readings - 1), 0)::BIGINT AS n_repeats,
    count(observed_at) AS n_kept,
    count(*) FILTER (n_waits > 1) AS n_conflicts,
    count(*) FILTER (n_waits = 0) AS n_null_waits,
    count(*) FILTER (observed_at > TIMESTAMPTZ '2025-11-12 08:00:00+00') AS n_future
FROM entity_profiles LEFT JOIN raw USING (entity_code) LEFT JOIN kept USING (entity_code)
GROUP BY entity_code, n_all, n_readable
