-- The six headline metric values in one row.
SELECT (SELECT value FROM @report(kpi_total_employees)) AS total_employees,
       (SELECT value FROM @report(kpi_max_salary)) AS max_salary,
       (SELECT value FROM @report(kpi_largest_department)) AS largest_department,
       (SELECT value FROM @report(kpi_highest_turnover_role)) AS highest_turnover_role,
       (SELECT value FROM @report(kpi_average_tenure)) AS average_tenure,
       (SELECT value FROM @report(kpi_top_location)) AS top_location
