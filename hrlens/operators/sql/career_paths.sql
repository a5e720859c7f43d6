-- Every path of every person, counted.
WITH RECURSIVE people AS (SELECT DISTINCT employee_id FROM job_history),
begun AS (
  SELECT DISTINCT employee_id, day, job_title FROM (
    SELECT employee_id, start_date AS day, job_id FROM job_history
    UNION ALL SELECT employee_id, DATE '9999-12-31', job_id FROM employees SEMI JOIN people USING (employee_id)
  ) JOIN jobs USING (job_id)
),
paths AS (
  SELECT employee_id, day, [job_title] AS path FROM begun
  UNION SELECT p.employee_id, b.day, list_append(p.path, b.job_title)
  FROM paths p JOIN begun b ON b.employee_id = p.employee_id AND b.day > p.day AND b.job_title <> p.path[-1]
)
SELECT path, count(DISTINCT employee_id) AS people, count(DISTINCT employee_id) / (SELECT count(*) FROM people) AS share
FROM paths WHERE len(path) > 1 GROUP BY path HAVING count(DISTINCT employee_id) * 10000 >= (SELECT count(*) FROM people)
