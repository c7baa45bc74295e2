SELECT department_id, department_name, location, budget FROM departments ORDER BY department_id
