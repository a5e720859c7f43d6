-- The employees dump as read back: upper-case headers, hire dates as DD-MON-YY text.
SELECT employee_id AS EMPLOYEE_ID, first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL,
       phone_number AS PHONE_NUMBER, upper(strftime(hire_date, '%d-%b-%y')) AS HIRE_DATE, job_id AS JOB_ID,
       salary AS SALARY, commission_pct AS COMMISSION_PCT, manager_id AS MANAGER_ID, department_id AS DEPARTMENT_ID
FROM employees
