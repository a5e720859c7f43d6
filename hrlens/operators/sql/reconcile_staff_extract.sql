-- People of the dumps and of the employees table, and the fields in which they differ.
WITH lines AS @report(ingest_staff_extract),
dumped AS (
  SELECT * FROM lines WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file DESC, line_no DESC) = 1
),
trimmed AS (
  SELECT CAST(employee_id AS VARCHAR) AS employee_id, hire_date, salary,
         CAST(manager_id AS VARCHAR) AS manager_id, CAST(department_id AS VARCHAR) AS department_id,
         replace(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '"', '') AS last_name,
         replace(regexp_replace(email, '^\s+|\s+$', '', 'g'), '"', '') AS email,
         replace(regexp_replace(job_id, '^\s+|\s+$', '', 'g'), '"', '') AS job_id
  FROM employees
),
stored AS (
  SELECT * REPLACE (
    CASE WHEN last_name NOT IN ('None', '<NA>') THEN last_name END AS last_name,
    CASE WHEN email NOT IN ('None', '<NA>') THEN email END AS email,
    CASE WHEN job_id NOT IN ('None', '<NA>') THEN job_id END AS job_id)
  FROM trimmed
),
compared AS (
  SELECT coalesce(d.employee_id, s.employee_id) AS employee_id,
         d.employee_id IS NOT NULL AS is_dumped, s.employee_id IS NOT NULL AS is_stored,
         list_filter([
           CASE WHEN d.last_name IS DISTINCT FROM s.last_name THEN 'last_name' END,
           CASE WHEN d.email IS DISTINCT FROM s.email THEN 'email' END,
           CASE WHEN d.hire_date IS DISTINCT FROM s.hire_date THEN 'hire_date' END,
           CASE WHEN d.job_id IS DISTINCT FROM s.job_id THEN 'job_id' END,
           CASE WHEN round(d.salary, 2) IS DISTINCT FROM CAST(s.salary AS DOUBLE) THEN 'salary' END,
           CASE WHEN d.manager_id IS DISTINCT FROM s.manager_id THEN 'manager_id' END,
           CASE WHEN d.department_id IS DISTINCT FROM s.department_id THEN 'department_id' END
         ], lambda x: x IS NOT NULL) AS fields
  FROM dumped d FULL JOIN stored s ON d.employee_id = s.employee_id
)
SELECT employee_id,
       CASE WHEN NOT is_stored THEN 'extract only' WHEN NOT is_dumped THEN 'table only'
            WHEN len(fields) = 0 THEN 'same' ELSE 'different' END AS status,
       CASE WHEN is_dumped AND is_stored THEN fields ELSE [] END AS differing_fields
FROM compared
