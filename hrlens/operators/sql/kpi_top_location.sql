-- City of the single largest location-report row, ties to the lowest city, region, country, department.
WITH lh AS @report(location_headcount),
v AS (SELECT (SELECT city FROM lh ORDER BY employee_count DESC NULLS LAST, city, region, country, department LIMIT 1) AS value)
SELECT value, COALESCE(value, 'N/A') AS label FROM v
