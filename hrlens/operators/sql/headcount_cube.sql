-- Headcount and payroll on every level of places, each level counted by itself.
WITH places AS (
  SELECT d.department_id, r.region_name AS region, c.country_name AS country, l.city, d.department_name AS department
  FROM regions r JOIN countries c ON c.region_id = r.region_id
  JOIN locations l ON l.country_id = c.country_id
  JOIN departments d ON d.location_id = l.location_id
), staff AS (
  SELECT p.region, p.country, p.city, p.department, e.employee_id, e.salary
  FROM places p FULL JOIN employees e ON e.department_id = p.department_id
), levels AS (
  SELECT 'department' AS level, * FROM staff WHERE region IS NOT NULL
  UNION ALL SELECT 'city', region, country, city, NULL, employee_id, salary FROM staff WHERE region IS NOT NULL
  UNION ALL SELECT 'country', region, country, NULL, NULL, employee_id, salary FROM staff WHERE region IS NOT NULL
  UNION ALL SELECT 'region', region, NULL, NULL, NULL, employee_id, salary FROM staff
  UNION ALL SELECT 'all', NULL, NULL, NULL, NULL, employee_id, salary FROM staff
)
SELECT level, region, country, city, department, count(employee_id) AS employee_count,
       CAST(COALESCE(sum(salary), 0) AS DECIMAL(22,2)) AS payroll
FROM levels GROUP BY 1, 2, 3, 4, 5
