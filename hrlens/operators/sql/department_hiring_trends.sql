-- Hires per department name and calendar year with the exact mean salary of each cohort.
WITH g AS (
  SELECT d.department_name AS department, CAST(year(e.hire_date) AS BIGINT) AS year, count(*) AS hires,
         sum(CAST(e.salary * 100 AS HUGEINT)) AS sc, count(e.salary) AS ns
  FROM employees e JOIN departments d ON d.department_id = e.department_id
  WHERE e.hire_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT department, year, CAST(hires AS BIGINT) AS hires,
       CASE WHEN ns = 0 THEN NULL
            ELSE CAST(CAST(sign(sc) * ((2 * abs(sc) + ns) // (2 * ns)) AS DECIMAL(20,2)) * 0.01 AS DECIMAL(12,2)) END AS avg_salary
FROM g ORDER BY department, year
