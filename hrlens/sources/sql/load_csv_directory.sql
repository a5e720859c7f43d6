-- Tables loaded from each export folder (only .csv files) with their line counts.
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS directory,
       regexp_replace(lower(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.csv$', '')), '[ -]', '_', 'g') AS table_name,
       count(*) AS row_count
FROM staff_extract WHERE regexp_extract(source_file, '([^/]*)$', 1) LIKE '%.csv'
GROUP BY 1, 2
