-- Department name with the most assigned staff, ties to the lowest name.
WITH dsa AS @report(department_salary_analysis),
v AS (SELECT (SELECT department FROM dsa ORDER BY employee_count DESC NULLS LAST, department LIMIT 1) AS value)
SELECT value, COALESCE(value, 'N/A') AS label FROM v
