-- Mean whole-year tenure of assigned staff (days / 365.25 over all staff when none), with a years label.
WITH tc AS @report(tenure_comparison),
v AS (
  SELECT CASE WHEN (SELECT count(*) FROM tc) > 0 THEN (SELECT avg(tenure) FROM tc)
              ELSE (SELECT avg(DATE '2025-04-01' - hire_date) / 365.25 FROM employees) END AS value
)
SELECT value, COALESCE(format('{:.1f}', value) || ' Yrs', 'N/A') AS label FROM v
