-- Who is paid on the last day of every month, month by month.
WITH counting AS (
  SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY employee_id, start_date ORDER BY record_id DESC) = 1
),
held AS (SELECT *, lead(start_date) OVER (PARTITION BY employee_id ORDER BY start_date) AS next FROM counting),
gone AS (
  SELECT employee_id, max(end_date) AS last_day FROM job_history
  WHERE employee_id NOT IN (SELECT employee_id FROM employees) GROUP BY employee_id
),
people AS (
  SELECT employee_id, DATE '9999-12-31' AS last_day FROM employees
  UNION ALL SELECT * FROM gone WHERE last_day IS NOT NULL
),
months AS (
  SELECT CAST(m AS DATE) AS month, last_day(m) AS month_end
  FROM (SELECT unnest(generate_series((SELECT date_trunc('month', min(start_date)) FROM pay_history), TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS m)
)
SELECT department_id, month, count(*) AS headcount, CAST(coalesce(sum(salary), 0) AS DECIMAL(22, 2)) AS payroll,
       count(*) FILTER (salary IS NULL) AS missing_salaries
FROM months JOIN held ON start_date <= month_end AND (next IS NULL OR next > month_end)
JOIN people ON people.employee_id = held.employee_id AND last_day >= month_end
GROUP BY department_id, month
