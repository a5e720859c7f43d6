-- Every department's roster rows together, with the department id.
SELECT e.department_id, e.employee_id,
       COALESCE(e.first_name, '') || ' ' || COALESCE(e.last_name, '') AS name,
       e.salary, e.hire_date, d.department_name AS department
FROM employees e JOIN departments d ON d.department_id = e.department_id
