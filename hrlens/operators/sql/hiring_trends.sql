-- Hires per calendar year, in year order.
SELECT CAST(year(hire_date) AS BIGINT) AS year, count(*) AS hires
FROM employees WHERE hire_date IS NOT NULL GROUP BY 1 ORDER BY 1
