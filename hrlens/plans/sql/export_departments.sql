-- The departments dump as read back, with upper-case headers.
SELECT department_id AS DEPARTMENT_ID, department_name AS DEPARTMENT_NAME, manager_id AS MANAGER_ID,
       location_id AS LOCATION_ID
FROM departments
