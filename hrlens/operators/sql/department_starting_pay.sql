-- Hires and starting salaries per department name and hire year, each person once.
WITH hired AS (
  SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY start_date, record_id DESC) = 1
)
SELECT d.department_name AS department, year(h.start_date) AS year, count(*) AS hires,
       CAST(round(CAST(sum(h.salary) AS DOUBLE) / count(h.salary) + 1e-9, 2) AS DECIMAL(12,2)) AS avg_starting_salary,
       min(h.salary) AS min_starting_salary, max(h.salary) AS max_starting_salary
FROM hired h JOIN departments d USING (department_id)
GROUP BY ALL
