SELECT seq, batch_id, employee_id, name, position, start_date, salary, department_id, is_dirty
FROM staged_employee_feed
