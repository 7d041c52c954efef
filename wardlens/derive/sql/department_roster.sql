SELECT hospital_id, count(*) AS num_departments, string_agg(department_id, ',' ORDER BY department_id) AS department_ids
FROM departments
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id
