-- Walks every reporting line upwards; UNION drops repeated pairs, which ends circles.
WITH RECURSIVE known AS (
  SELECT e.employee_id, e.salary, m.employee_id AS manager_id
  FROM employees e LEFT JOIN employees m ON e.manager_id = m.employee_id
),
above(employee_id, manager_id) AS (
  SELECT employee_id, manager_id FROM known WHERE manager_id IS NOT NULL
  UNION
  SELECT a.employee_id, k.manager_id FROM above a JOIN known k ON a.manager_id = k.employee_id WHERE k.manager_id IS NOT NULL
),
tops AS (
  SELECT employee_id, employee_id AS top_id FROM known WHERE manager_id IS NULL
  UNION ALL
  SELECT a.employee_id, a.manager_id FROM above a JOIN known k ON a.manager_id = k.employee_id WHERE k.manager_id IS NULL
),
levels AS (SELECT employee_id, count(*) AS n FROM above GROUP BY 1),
teams AS (
  SELECT a.manager_id AS employee_id, count(*) AS n, sum(k.salary) AS pay
  FROM above a JOIN known k ON a.employee_id = k.employee_id WHERE a.employee_id <> a.manager_id GROUP BY 1
),
direct AS (SELECT manager_id AS employee_id, count(*) AS n FROM known WHERE manager_id <> employee_id GROUP BY 1)
SELECT k.employee_id, CASE WHEN t.top_id IS NOT NULL THEN coalesce(l.n, 0) END AS level, t.top_id AS top_manager_id,
       coalesce(d.n, 0) AS direct_reports, coalesce(s.n, 0) AS total_reports, coalesce(s.pay, 0) AS team_salary
FROM known k LEFT JOIN tops t USING (employee_id) LEFT JOIN levels l USING (employee_id)
LEFT JOIN direct d USING (employee_id) LEFT JOIN teams s USING (employee_id)
