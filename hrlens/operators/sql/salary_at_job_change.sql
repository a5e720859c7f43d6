-- Salary on the first and last day of every past job, by looking through all pay records of the person.
WITH jobs AS (SELECT *, coalesce(end_date, DATE '2025-04-01') AS last_day FROM job_history),
paid AS (
  SELECT employee_id, job_id, start_date, end_date,
    (SELECT max_by(struct_pack(s := p.salary), (p.start_date, p.record_id)) FROM pay_history p
     WHERE p.employee_id = j.employee_id AND p.start_date <= j.start_date).s AS salary_at_start,
    (SELECT max_by(struct_pack(s := p.salary), (p.start_date, p.record_id)) FROM pay_history p
     WHERE p.employee_id = j.employee_id AND p.start_date <= j.last_day).s AS salary_at_end
  FROM jobs j
)
SELECT *, coalesce(CASE WHEN salary_at_start <> 0 THEN
    round(CAST(salary_at_end - salary_at_start AS DOUBLE) / salary_at_start * 100, 2) END, 0.0) AS growth_pct
FROM paid
