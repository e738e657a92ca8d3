WITH texts AS (
    SELECT raw_text, count(*) AS n_values, regexp_replace(raw_text, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare
    FROM (SELECT unnest([event_opening_time, event_closing_time]) AS raw_text FROM event_days)
    WHERE raw_text IS NOT NULL
    GROUP BY raw_text
),
forms AS (
    SELECT
        *,
        replace(lower(bare), '.', ':') AS typed,
        regexp_extract(typed, '^(\d\d?)(?::(\d\d))? *(am|pm)$', ['h', 'm', 'half']) AS twelve,
        regexp_full_match(
            bare, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d((\.\d{1,9})?(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00)))?'
        ) AND bare >= '0001' AND try_cast(bare[:10] AS DATE) IS NOT NULL AS is_iso
    FROM texts
),
fields AS (
    SELECT *, CASE
        WHEN is_iso THEN try_cast(string_split(bare[12:19], ':') AS INT[])
        WHEN twelve.half <> '' THEN [
            try_cast(replace(twelve.h, '12', '0') AS INT) + if(twelve.half = 'pm', 12, 0), ('0' || twelve.m)::INT, 0
        ]
        WHEN regexp_full_match(typed, '\d{3,4}') THEN [try_cast(typed AS INT) // 100, try_cast(typed AS INT) % 100, 0]
        WHEN regexp_full_match(typed, '\d\d?:\d\d(:\d\d)?') THEN try_cast(string_split(typed || ':00', ':') AS INT[])
    END AS hms
    FROM forms
)
SELECT
    raw_text,
    n_values,
    if(hms[1] < 24 AND hms[2] < 60 AND hms[3] < 60, printf('%02d:%02d:%02d', hms[1], hms[2], hms[3]), NULL)
        AS clock_time,
    CASE
        WHEN lower(bare) IN ('', 'na', 'null', 'none') THEN 'blank' WHEN clock_time IS NULL THEN 'rejected' ELSE 'ok'
    END AS status
FROM fields
