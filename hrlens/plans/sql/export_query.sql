-- Headcount, payroll and latest hire per department name.
SELECT d.department_name, COUNT(e.employee_id) AS staff, SUM(e.salary) AS payroll, MAX(e.hire_date) AS last_hire
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_name
