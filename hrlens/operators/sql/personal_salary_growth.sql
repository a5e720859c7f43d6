-- Each employee's salary against their own at hire.
WITH hired AS (
  SELECT * FROM pay_history QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY start_date, record_id DESC) = 1
),
growth AS (
  SELECT e.employee_id, h.salary AS first_salary, e.salary,
         CASE WHEN e.salary IS NULL OR h.salary IS NULL OR h.salary = 0 THEN 0.0
              ELSE sign(e.salary - h.salary)
                   * floor(CAST(abs(e.salary - h.salary) AS DOUBLE) * 10000 / CAST(h.salary AS DOUBLE) + 0.5 + 1e-9) / 100 END AS growth_pct
  FROM employees e JOIN hired h USING (employee_id)
)
SELECT *, CASE WHEN growth_pct <= -50.0001 THEN 'Decrease >50%' WHEN growth_pct <= -0.0001 THEN 'Decrease 0-50%'
               WHEN growth_pct <= 0.0001 THEN 'No Change' WHEN growth_pct <= 50.0001 THEN 'Increase 0-50%'
               ELSE 'Increase >50%' END AS growth_range
FROM growth
