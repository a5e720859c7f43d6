-- Headcount and movements per department and year, quiet years included.
WITH lines AS @report(ingest_staff_extract),
people AS (
  SELECT * FROM lines WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file DESC, line_no DESC) = 1
),
counted AS (
  SELECT department_id, year(hire_date) AS joined, year(exit_date) AS went FROM people
  WHERE hire_date IS NOT NULL AND (exit_date IS NULL OR exit_date >= hire_date)
),
bounds AS (SELECT max(greatest(joined, coalesce(went, joined))) AS last_year FROM counted),
years AS (
  SELECT department_id, unnest(range(min(joined), (SELECT last_year FROM bounds) + 1)) AS year
  FROM counted GROUP BY department_id
),
totals AS (
  SELECT y.department_id, y.year,
         count(*) FILTER (c.joined < y.year) - count(*) FILTER (c.went < y.year) AS opening_headcount,
         count(*) FILTER (c.joined = y.year) AS joiners, count(*) FILTER (c.went = y.year) AS leavers
  FROM years y JOIN counted c ON y.department_id IS NOT DISTINCT FROM c.department_id GROUP BY ALL
)
SELECT *, opening_headcount + joiners - leavers AS closing_headcount,
       CASE WHEN 2 * opening_headcount + joiners - leavers = 0 THEN 0.0
            ELSE 200.0 * leavers / (2 * opening_headcount + joiners - leavers) END AS attrition_rate
FROM totals
