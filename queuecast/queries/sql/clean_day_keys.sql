WITH parsed AS (
    SELECT
        event_date AS raw_text,
        count(*) AS n_rows,
        CASE
            WHEN event_date LIKE '0000%' THEN NULL
            WHEN regexp_full_match(event_date, '\d{4}-\d\d-\d\d') THEN try_strptime(event_date, '%Y-%m-%d')
            WHEN regexp_full_match(event_date, '\d{8}') THEN try_strptime(event_date, '%Y%m%d')
        END::DATE AS park_date
    FROM event_days
    WHERE event_date IS NOT NULL
    GROUP BY event_date
)
SELECT *, CASE WHEN park_date IS NULL THEN 'rejected' WHEN len(raw_text) = 8 THEN 'compact' ELSE 'iso' END AS key_format
FROM parsed
