SELECT f.seq, f.employee_id,
       CAST((f.name IS DISTINCT FROM e.name)::INT + (f.position IS DISTINCT FROM e.position)::INT
          + (f.start_date IS DISTINCT FROM e.start_date)::INT + (f.salary IS DISTINCT FROM e.salary)::INT
          + (f.department_id IS DISTINCT FROM e.department_id)::INT
          + (f.is_dirty IS DISTINCT FROM e.is_dirty)::INT AS INTEGER) AS changed
FROM (SELECT DISTINCT * FROM staged_employee_feed) f JOIN employees e USING (employee_id)
