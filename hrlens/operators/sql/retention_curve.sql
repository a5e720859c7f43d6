-- Survival estimate per job and year of service, each year from all people of the job.
WITH lines AS @report(ingest_staff_extract),
newest AS (
  SELECT * FROM lines WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file DESC, line_no DESC) = 1
),
people AS (
  SELECT coalesce(job_id, '(none)') AS job, job_id, coalesce(exit_date <= DATE '2025-04-01', false) AS gone,
         CASE WHEN exit_date <= DATE '2025-04-01' THEN exit_date ELSE DATE '2025-04-01' END - hire_date AS days
  FROM newest WHERE hire_date <= DATE '2025-04-01' AND (exit_date IS NULL OR exit_date >= hire_date)
),
years AS (
  SELECT job, any_value(job_id) AS job_id, unnest(range(1, CAST(floor(max(days) / 365.25) AS BIGINT) + 1)) AS year FROM people GROUP BY job
),
steps AS (
  SELECT a.job, a.days, 1 - count(*) FILTER (b.gone AND b.days = a.days) / count(*) AS stayed
  FROM (SELECT DISTINCT job, days FROM people WHERE gone) a JOIN people b ON a.job = b.job AND b.days >= a.days GROUP BY a.job, a.days
)
SELECT job_id, year,
  (SELECT count(*) FROM people p WHERE p.job = y.job AND p.days >= year * 365.25) AS observed,
  (SELECT count(*) FROM people p WHERE p.job = y.job AND p.gone AND p.days <= year * 365.25) AS leavers,
  coalesce((SELECT product(stayed) FROM steps s WHERE s.job = y.job AND s.days <= year * 365.25), 1.0) AS retention
FROM years y
