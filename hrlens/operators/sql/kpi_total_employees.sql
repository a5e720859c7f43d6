-- Count of all employee rows with a text label.
SELECT CASE WHEN count(*) > 0 THEN count(*) END AS value,
       COALESCE(CAST(CASE WHEN count(*) > 0 THEN count(*) END AS VARCHAR), 'N/A') AS label
FROM employees
