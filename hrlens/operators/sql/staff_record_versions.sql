-- Versions of each person's record: the lines at which a field changes from one file to the next.
WITH lines AS @report(ingest_staff_extract),
counting AS (
  SELECT * FROM lines WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, source_file ORDER BY line_no DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER person AS place, list_filter([
    CASE WHEN first_name IS DISTINCT FROM lag(first_name) OVER person THEN 'first_name' END,
    CASE WHEN last_name IS DISTINCT FROM lag(last_name) OVER person THEN 'last_name' END,
    CASE WHEN email IS DISTINCT FROM lag(email) OVER person THEN 'email' END,
    CASE WHEN phone_number IS DISTINCT FROM lag(phone_number) OVER person THEN 'phone_number' END,
    CASE WHEN hire_date IS DISTINCT FROM lag(hire_date) OVER person THEN 'hire_date' END,
    CASE WHEN job_id IS DISTINCT FROM lag(job_id) OVER person THEN 'job_id' END,
    CASE WHEN salary IS DISTINCT FROM lag(salary) OVER person THEN 'salary' END,
    CASE WHEN commission_pct IS DISTINCT FROM lag(commission_pct) OVER person THEN 'commission_pct' END,
    CASE WHEN manager_id IS DISTINCT FROM lag(manager_id) OVER person THEN 'manager_id' END,
    CASE WHEN department_id IS DISTINCT FROM lag(department_id) OVER person THEN 'department_id' END,
    CASE WHEN exit_date IS DISTINCT FROM lag(exit_date) OVER person THEN 'exit_date' END,
    CASE WHEN performance_rating IS DISTINCT FROM lag(performance_rating) OVER person THEN 'performance_rating' END,
    CASE WHEN bonus IS DISTINCT FROM lag(bonus) OVER person THEN 'bonus' END
  ], lambda x: x IS NOT NULL) AS differing
  FROM counting WINDOW person AS (PARTITION BY employee_id ORDER BY source_file)
)
SELECT employee_id, row_number() OVER person AS version, source_file AS valid_from, lead(source_file) OVER person AS valid_to,
       CASE WHEN place = 1 THEN [] ELSE differing END AS changed_fields,
       first_name, last_name, email, phone_number, hire_date, job_id, salary, commission_pct, manager_id, department_id, exit_date, performance_rating, bonus
FROM compared WHERE place = 1 OR len(differing) > 0
WINDOW person AS (PARTITION BY employee_id ORDER BY source_file)
