-- Salary bands ordered by headcount, largest first.
WITH d AS @report(salary_distribution)
SELECT salary_range, employee_count FROM d
WHERE salary_range IS NOT NULL AND employee_count IS NOT NULL
ORDER BY employee_count DESC, salary_range
