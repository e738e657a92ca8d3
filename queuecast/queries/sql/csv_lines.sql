-- The lines of all feed files; the header is line 0. Fields are null where the quoting is broken.
WITH numbered AS (
    SELECT file_path, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
    FROM (
        SELECT file_path, [
            l FOR l IN regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') IF l <> ''
        ] AS lines
        FROM feed_files
    )
)
SELECT file_path, line_no, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
    nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] END AS fields
FROM numbered
