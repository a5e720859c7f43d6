-- Mean, minimum and maximum salary per department as three series; whole-number rounding halves to even.
WITH dsa AS @report(department_salary_analysis),
long AS (
  SELECT department, 'avg_salary' AS metric, CAST(avg_salary AS DOUBLE) AS value FROM dsa
  UNION ALL SELECT department, 'min_salary', CAST(min_salary AS DOUBLE) FROM dsa
  UNION ALL SELECT department, 'max_salary', CAST(max_salary AS DOUBLE) FROM dsa
)
SELECT department, metric, value, round_even(value, 0) AS rounded_value FROM long
