SELECT a.*, v.employee_id IS NOT NULL AS known, v.position, v.salary, v.department_id
FROM (SELECT DISTINCT seq, employee_id, project_id, assigned_at FROM assignment_feed) a
LEFT JOIN employee_versions v ON v.employee_id = a.employee_id
  AND (v.valid_from IS NULL OR v.valid_from <= a.assigned_at) AND (v.valid_to IS NULL OR v.valid_to > a.assigned_at)
