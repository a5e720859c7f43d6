-- Department name for every department id employees carry; a fixed text when unknown.
SELECT ids.department_id,
       COALESCE(d.department_name, 'Department not found') AS department_name
FROM (SELECT DISTINCT department_id FROM employees) ids
LEFT JOIN departments d ON d.department_id = ids.department_id
