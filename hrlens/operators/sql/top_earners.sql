-- The fifteen highest salaries among the per-department top three, with a dollar label.
WITH ts AS @report(top_salaries)
SELECT employee_id, name, salary, '$' || format('{:,.0f}', CAST(salary AS DOUBLE)) AS label
FROM ts WHERE name IS NOT NULL AND salary IS NOT NULL
ORDER BY salary DESC, employee_id LIMIT 15
