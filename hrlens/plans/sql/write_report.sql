-- The department salary analysis as written and read back.
SELECT * FROM @report(department_salary_analysis)
