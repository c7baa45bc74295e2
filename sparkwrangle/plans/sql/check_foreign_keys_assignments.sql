SELECT seq, employee_id, project_id,
       employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees) AS missing_employee,
       project_id IS NULL OR project_id NOT IN (SELECT project_id FROM projects) AS missing_project
FROM (SELECT DISTINCT seq, employee_id, project_id FROM assignment_feed)
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees)
   OR project_id IS NULL OR project_id NOT IN (SELECT project_id FROM projects)
