-- Header fields of every published output and the column names they normalize to:
-- the thirteen reports and two dumps, and the shared header of each department's roster.
WITH files(report, header) AS (VALUES
  ('salary_rank', 'Department'),
  ('salary_rank', 'Employee ID'),
  ('salary_rank', 'Name'),
  ('salary_rank', 'Salary'),
  ('salary_rank', 'Rank'),
  ('salary_rank', 'Dense Rank'),
  ('salary_quartiles', 'Department'),
  ('salary_quartiles', 'Employee ID'),
  ('salary_quartiles', 'Name'),
  ('salary_quartiles', 'Salary'),
  ('salary_quartiles', 'Quartile'),
  ('tenure_comparison', 'Department'),
  ('tenure_comparison', 'Employee ID'),
  ('tenure_comparison', 'Name'),
  ('tenure_comparison', 'Hire Date'),
  ('tenure_comparison', 'Tenure'),
  ('tenure_comparison', 'Prev Tenure'),
  ('tenure_comparison', 'Next Tenure'),
  ('top_salaries', 'Department'),
  ('top_salaries', 'Employee ID'),
  ('top_salaries', 'Name'),
  ('top_salaries', 'Salary'),
  ('top_salaries', 'Rank'),
  ('salary_growth', 'Department'),
  ('salary_growth', 'Employee ID'),
  ('salary_growth', 'Name'),
  ('salary_growth', 'Hire Date'),
  ('salary_growth', 'Salary'),
  ('salary_growth', 'First Salary'),
  ('salary_growth', 'Growth %'),
  ('job_history_analysis', 'Employee ID'),
  ('job_history_analysis', 'Name'),
  ('job_history_analysis', 'Job Title'),
  ('job_history_analysis', 'Start Date'),
  ('job_history_analysis', 'End Date'),
  ('job_history_analysis', 'Tenure (Months)'),
  ('job_history_analysis', 'Job Switch Count'),
  ('location_headcount', 'Region'),
  ('location_headcount', 'Country'),
  ('location_headcount', 'City'),
  ('location_headcount', 'Department'),
  ('location_headcount', 'Employee Count'),
  ('location_headcount', 'Average Salary'),
  ('job_salary_statistics', 'Job ID'),
  ('job_salary_statistics', 'Job Title'),
  ('job_salary_statistics', 'Department'),
  ('job_salary_statistics', 'Total Employees'),
  ('job_salary_statistics', 'Avg Salary'),
  ('job_salary_statistics', 'Median Salary'),
  ('job_salary_statistics', 'Min Salary'),
  ('job_salary_statistics', 'Max Salary'),
  ('salary_distribution', 'Salary Range'),
  ('salary_distribution', 'Employee Count'),
  ('department_salary_analysis', 'Department'),
  ('department_salary_analysis', 'Employee Count'),
  ('department_salary_analysis', 'Avg Salary'),
  ('department_salary_analysis', 'Min Salary'),
  ('department_salary_analysis', 'Max Salary'),
  ('job_experience_salary', 'Job Title'),
  ('job_experience_salary', 'Avg Salary'),
  ('job_experience_salary', 'Avg Experience (Years)'),
  ('top_bottom_jobs', 'Job Title'),
  ('top_bottom_jobs', 'Avg Salary'),
  ('job_turnover_analysis', 'Job Title'),
  ('job_turnover_analysis', 'Current Employees'),
  ('job_turnover_analysis', 'Past Employees'),
  ('job_turnover_analysis', 'Turnover Rate (%)'),
  ('all_employees', 'EMPLOYEE_ID'),
  ('all_employees', 'FIRST_NAME'),
  ('all_employees', 'LAST_NAME'),
  ('all_employees', 'EMAIL'),
  ('all_employees', 'PHONE_NUMBER'),
  ('all_employees', 'HIRE_DATE'),
  ('all_employees', 'JOB_ID'),
  ('all_employees', 'SALARY'),
  ('all_employees', 'COMMISSION_PCT'),
  ('all_employees', 'MANAGER_ID'),
  ('all_employees', 'DEPARTMENT_ID'),
  ('all_departments', 'DEPARTMENT_ID'),
  ('all_departments', 'DEPARTMENT_NAME'),
  ('all_departments', 'MANAGER_ID'),
  ('all_departments', 'LOCATION_ID')
),
roster_header(header) AS (VALUES ('Employee ID'), ('Name'), ('Salary'), ('Hire Date'), ('Department')),
rosters AS (
  SELECT 'dept_' || CAST(d.department_id AS VARCHAR) AS report, h.header
  FROM departments d, roster_header h
)
SELECT report, header, replace(lower(trim(header)), ' ', '_') AS column_name
FROM (SELECT * FROM files UNION ALL SELECT * FROM rosters)
