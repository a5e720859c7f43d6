-- Percent of assigned staff per tenure band of whole years, at most twenty bands.
WITH tc AS @report(tenure_comparison),
s AS (SELECT min(tenure) AS lo, max(tenure) AS hi, count(*) AS n FROM tc),
w AS (SELECT lo, n, (hi - lo + 20) // 20 AS width FROM s),
b AS (SELECT (tc.tenure - w.lo) // w.width AS k FROM tc, w)
SELECT CAST(w.lo + b.k * w.width AS BIGINT) AS bin_start, CAST(w.lo + (b.k + 1) * w.width AS BIGINT) AS bin_end,
       count(*) AS employee_count, count(*) * 100.0 / w.n AS pct
FROM b, w GROUP BY b.k, w.lo, w.width, w.n ORDER BY 1
