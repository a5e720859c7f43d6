-- Employees in five ordered salary-growth ranges (upper edges included), empty ranges as zero.
WITH g AS @report(salary_growth),
b AS (
  SELECT CASE WHEN growth_pct <= -50.0001 THEN 1 WHEN growth_pct <= -0.0001 THEN 2
              WHEN growth_pct <= 0.0001 THEN 3 WHEN growth_pct <= 50.0001 THEN 4 ELSE 5 END AS k
  FROM g WHERE growth_pct IS NOT NULL
),
labels(bucket_order, growth_range) AS (
  VALUES (1, 'Decrease >50%'), (2, 'Decrease 0-50%'), (3, 'No Change'), (4, 'Increase 0-50%'), (5, 'Increase >50%')
)
SELECT CAST(l.bucket_order AS BIGINT) AS bucket_order, l.growth_range,
       CAST((SELECT count(*) FROM b WHERE b.k = l.bucket_order) AS BIGINT) AS employee_count
FROM labels l ORDER BY 1
