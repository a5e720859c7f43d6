-- The headline metric row, which reading the published reports back must reproduce.
SELECT * FROM @report(kpi_summary)
