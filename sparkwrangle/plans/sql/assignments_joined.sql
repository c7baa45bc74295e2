SELECT a.employee_id, e.name, e.position, e.start_date, e.salary, e.is_dirty, d.department_name,
       p.project_name, p.project_type, p.budget AS project_budget, a.role_on_project
FROM loaded_assignments a JOIN employees e USING (employee_id)
LEFT JOIN departments d ON e.department_id = d.department_id
JOIN projects p ON p.project_id = a.project_id
