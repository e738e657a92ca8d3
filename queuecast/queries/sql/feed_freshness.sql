SELECT
    regexp_replace(file_path, '/?[^/]*$', '') AS folder,
    count(*) OVER (PARTITION BY folder) AS n_files,
    file_path AS newest_file,
    modified_at AS newest_modified_at,
    (epoch_us(TIMESTAMPTZ '2025-11-12 08:00:00+00') - epoch_us(modified_at)) / 3600000000 AS age_hours
FROM feed_files
WHERE lower(file_path) LIKE '%.csv'
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path DESC) = 1
