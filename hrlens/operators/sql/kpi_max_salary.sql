-- Largest salary among staff whose job is in jobs (all staff when none is), with a dollar label.
WITH m AS (
  SELECT CASE WHEN (SELECT count(*) FROM employees e JOIN jobs j ON j.job_id = e.job_id) > 0
              THEN (SELECT max(e.salary) FROM employees e JOIN jobs j ON j.job_id = e.job_id)
              ELSE (SELECT max(salary) FROM employees) END AS value
)
SELECT value, COALESCE('$' || format('{:,.0f}', CAST(value AS DOUBLE)), 'N/A') AS label FROM m
