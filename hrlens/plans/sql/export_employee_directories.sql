-- Every department's contact directory together, with the department id.
SELECT e.department_id, e.employee_id,
       COALESCE(e.first_name, '') || ' ' || COALESCE(e.last_name, '') AS name,
       e.email, COALESCE(e.phone_number, 'N/A') AS phone, e.hire_date, j.job_title, e.salary,
       CASE WHEN m.employee_id IS NULL THEN 'No Manager'
            ELSE COALESCE(m.first_name, '') || ' ' || COALESCE(m.last_name, '') END AS manager,
       d.department_name AS department
FROM employees e
JOIN jobs j ON j.job_id = e.job_id
JOIN departments d ON d.department_id = e.department_id
LEFT JOIN employees m ON m.employee_id = e.manager_id
