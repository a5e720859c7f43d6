-- City, department, mean salary and headcount of each complete location-report row.
WITH lh AS @report(location_headcount)
SELECT city, department, average_salary, employee_count FROM lh
WHERE city IS NOT NULL AND average_salary IS NOT NULL AND employee_count IS NOT NULL
