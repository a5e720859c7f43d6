-- Links to nothing, and repeated, reversed or overlapping job history.
WITH periods AS (
  SELECT *, coalesce(end_date, DATE '9999-12-31') AS last_day, row_number() OVER () AS row_id FROM job_history
)
SELECT 'countries.region_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (region_id NOT IN (SELECT region_id FROM regions)) AS failed_rows
FROM countries WHERE region_id IS NOT NULL
UNION ALL
SELECT 'locations.country_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (country_id NOT IN (SELECT country_id FROM countries)) AS failed_rows
FROM locations WHERE country_id IS NOT NULL
UNION ALL
SELECT 'departments.location_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (location_id NOT IN (SELECT location_id FROM locations)) AS failed_rows
FROM departments WHERE location_id IS NOT NULL
UNION ALL
SELECT 'departments.manager_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (manager_id NOT IN (SELECT employee_id FROM employees)) AS failed_rows
FROM departments WHERE manager_id IS NOT NULL
UNION ALL
SELECT 'employees.job_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (job_id NOT IN (SELECT job_id FROM jobs)) AS failed_rows
FROM employees WHERE job_id IS NOT NULL
UNION ALL
SELECT 'employees.manager_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (manager_id NOT IN (SELECT employee_id FROM employees)) AS failed_rows
FROM employees WHERE manager_id IS NOT NULL
UNION ALL
SELECT 'employees.department_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (department_id NOT IN (SELECT department_id FROM departments)) AS failed_rows
FROM employees WHERE department_id IS NOT NULL
UNION ALL
SELECT 'job_history.employee_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (employee_id NOT IN (SELECT employee_id FROM employees)) AS failed_rows
FROM job_history WHERE employee_id IS NOT NULL
UNION ALL
SELECT 'job_history.job_id' AS check_name, count(*) AS rows_checked, count(*) FILTER (job_id NOT IN (SELECT job_id FROM jobs)) AS failed_rows
FROM job_history WHERE job_id IS NOT NULL
UNION ALL
SELECT 'job_history.repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_history)) FROM job_history
UNION ALL
SELECT 'job_history.reversed', count(*), count(*) FILTER (end_date < start_date) FROM job_history
UNION ALL
SELECT 'job_history.overlapping', count(*), count(*) FILTER (EXISTS (
  SELECT 1 FROM periods b WHERE b.employee_id = a.employee_id AND a.start_date <= a.last_day AND b.start_date <= b.last_day
    AND a.start_date <= b.last_day AND b.start_date <= a.last_day
    AND (a.start_date, a.last_day, a.job_id) IS DISTINCT FROM (b.start_date, b.last_day, b.job_id)))
FROM periods a
