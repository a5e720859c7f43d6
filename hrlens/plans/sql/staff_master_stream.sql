-- Newest line of every person and the number of their lines.
WITH lines AS @report(ingest_staff_extract)
SELECT employee_id, source_file, line_no, first_name, last_name, email, phone_number, hire_date, job_id, salary,
       commission_pct, manager_id, department_id, exit_date, performance_rating, bonus,
       count(*) OVER (PARTITION BY employee_id) AS lines_seen
FROM lines WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file DESC, line_no DESC) = 1
