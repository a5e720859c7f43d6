-- Row count of each of the seven HR base tables.
SELECT 'regions' AS table_name, count(*) AS row_count FROM regions
UNION ALL SELECT 'countries', count(*) FROM countries
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'jobs', count(*) FROM jobs
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'job_history', count(*) FROM job_history
