-- Row count of every published output: a roster per department, two dumps, thirteen reports.
SELECT 'dept_' || CAST(d.department_id AS VARCHAR) AS report,
       CAST((SELECT count(*) FROM employees e WHERE e.department_id = d.department_id) AS BIGINT) AS row_count
FROM departments d
UNION ALL SELECT 'all_employees', count(*) FROM employees
UNION ALL SELECT 'all_departments', count(*) FROM departments
UNION ALL SELECT 'salary_rank', count(*) FROM @report(salary_rank)
UNION ALL SELECT 'salary_quartiles', count(*) FROM @report(salary_quartiles)
UNION ALL SELECT 'tenure_comparison', count(*) FROM @report(tenure_comparison)
UNION ALL SELECT 'top_salaries', count(*) FROM @report(top_salaries)
UNION ALL SELECT 'salary_growth', count(*) FROM @report(salary_growth)
UNION ALL SELECT 'job_history_analysis', count(*) FROM @report(job_history_analysis)
UNION ALL SELECT 'location_headcount', count(*) FROM @report(location_headcount)
UNION ALL SELECT 'job_salary_statistics', count(*) FROM @report(job_salary_statistics)
UNION ALL SELECT 'salary_distribution', count(*) FROM @report(salary_distribution)
UNION ALL SELECT 'department_salary_analysis', count(*) FROM @report(department_salary_analysis)
UNION ALL SELECT 'job_experience_salary', count(*) FROM @report(job_experience_salary)
UNION ALL SELECT 'top_bottom_jobs', count(*) FROM @report(top_bottom_jobs)
UNION ALL SELECT 'job_turnover_analysis', count(*) FROM @report(job_turnover_analysis)
