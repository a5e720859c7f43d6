-- Most frequent department and city of each folder's employee dump, ties to the lowest text.
WITH lines AS (
  SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS directory,
         CASE WHEN department NOT IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan')
              THEN replace(regexp_replace(department, '^\s+|\s+$', '', 'g'), '"', '') END AS department,
         CASE WHEN city NOT IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan')
              THEN replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '"', '') END AS city
  FROM staff_listing
  WHERE source_file LIKE '%.csv'
    AND regexp_replace(lower(regexp_extract(source_file, '([^/]*)\.csv$', 1)), '[ -]', '_', 'g') = 'all_employees'
),
departments_by_size AS (
  SELECT directory, department FROM lines WHERE department NOT IN ('None', '<NA>') GROUP BY directory, department
  QUALIFY row_number() OVER (PARTITION BY directory ORDER BY count(*) DESC, department) = 1
),
cities_by_size AS (
  SELECT directory, city FROM lines WHERE city NOT IN ('None', '<NA>') GROUP BY directory, city
  QUALIFY row_number() OVER (PARTITION BY directory ORDER BY count(*) DESC, city) = 1
)
SELECT directory, d.department AS largest_department, c.city AS top_location
FROM (SELECT DISTINCT directory FROM lines)
LEFT JOIN departments_by_size d USING (directory) LEFT JOIN cities_by_size c USING (directory)
