-- Jobs held on each day on which someone begins a job, by comparing it with all of the person's jobs.
WITH jobs_held AS (
  SELECT DISTINCT * FROM job_history WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), days AS (
  SELECT d.employee_id, d.start_date AS day, count(*) AS held
  FROM (SELECT DISTINCT employee_id, start_date FROM jobs_held) d
  JOIN jobs_held j ON j.employee_id = d.employee_id AND j.start_date <= d.start_date AND (j.end_date IS NULL OR j.end_date >= d.start_date)
  GROUP BY 1, 2
)
SELECT employee_id, (SELECT count(*) FROM jobs_held j WHERE j.employee_id = days.employee_id) AS job_count,
       max(held) AS most_at_once, arg_min(day, (-held, day)) AS since
FROM days GROUP BY employee_id
