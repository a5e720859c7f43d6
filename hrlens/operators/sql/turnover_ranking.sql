-- Job titles by turnover rate, lowest first, with a one-decimal percent label.
WITH t AS @report(job_turnover_analysis)
SELECT job_title, turnover_rate, format('{:.1f}', turnover_rate) || '%' AS label
FROM t WHERE job_title IS NOT NULL AND turnover_rate IS NOT NULL
ORDER BY turnover_rate, job_title
