-- Extract fields with whole-value missing-data tokens set to NULL.
WITH nul AS (
  SELECT source_file, line_no,
    CASE WHEN employee_id IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE employee_id END AS employee_id,
    CASE WHEN first_name IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE first_name END AS first_name,
    CASE WHEN last_name IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE last_name END AS last_name,
    CASE WHEN email IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE email END AS email,
    CASE WHEN phone_number IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE phone_number END AS phone_number,
    CASE WHEN hire_date IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE hire_date END AS hire_date,
    CASE WHEN job_id IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE job_id END AS job_id,
    CASE WHEN salary IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE salary END AS salary,
    CASE WHEN commission_pct IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE commission_pct END AS commission_pct,
    CASE WHEN manager_id IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE manager_id END AS manager_id,
    CASE WHEN department_id IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE department_id END AS department_id,
    CASE WHEN exit_date IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE exit_date END AS exit_date,
    CASE WHEN performance_rating IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE performance_rating END AS performance_rating,
    CASE WHEN bonus IN ('NULL', 'null', '', 'NA', 'N/A', 'NaN', 'nan') THEN NULL ELSE bonus END AS bonus
  FROM staff_extract
)
SELECT * FROM nul
