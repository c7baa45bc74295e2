SELECT seq, employee_id, project_id, role_on_project, assigned_at FROM assignment_feed
