-- Whole years of service at 2025-04-01, from month differences counted in 31sts of a month.
SELECT employee_id,
       CAST(trunc((31 * ((year(DATE '2025-04-01') - year(hire_date)) * 12 + (month(DATE '2025-04-01') - month(hire_date)))
            + CASE WHEN day(DATE '2025-04-01') = day(hire_date)
                     OR (day(DATE '2025-04-01') = day(last_day(DATE '2025-04-01')) AND day(hire_date) = day(last_day(hire_date)))
                   THEN 0 ELSE day(DATE '2025-04-01') - day(hire_date) END) / 372) AS BIGINT) AS tenure
FROM employees
