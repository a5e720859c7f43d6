-- Job title with the highest turnover rate, ties to the lowest title.
WITH t AS @report(job_turnover_analysis),
v AS (SELECT (SELECT job_title FROM t ORDER BY turnover_rate DESC NULLS LAST, job_title LIMIT 1) AS value)
SELECT value, COALESCE(value, 'N/A') AS label FROM v
