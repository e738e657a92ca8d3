SELECT
    upper(f.entity_code) AS entity_code,
    if(park_code IS NULL, 'unknown_park', 'unknown_entity') AS reason,
    count(*) AS n_rows,
    count(DISTINCT f.entity_code) AS n_spellings
FROM wait_facts f
ANTI JOIN entity_profiles p ON p.entity_code = upper(f.entity_code)
LEFT JOIN parks ON park_code = regexp_replace(upper(f.entity_code), '[0-9]', '', 'g')
WHERE f.entity_code IS NOT NULL
GROUP BY ALL
