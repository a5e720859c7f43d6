-- Least-squares line of mean salary on mean experience over job titles, with fitted values.
WITH jes AS @report(job_experience_salary),
pts AS (
  SELECT job_title, CAST(avg_experience_years AS DOUBLE) AS x, CAST(avg_salary AS DOUBLE) AS y
  FROM jes WHERE avg_experience_years IS NOT NULL AND avg_salary IS NOT NULL
),
fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM pts)
SELECT job_title, x AS avg_experience_years, y AS avg_salary, slope * x + intercept AS fitted_salary,
       slope, intercept, r2
FROM pts, fit
