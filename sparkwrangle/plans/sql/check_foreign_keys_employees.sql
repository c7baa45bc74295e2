SELECT employee_id, department_id FROM employees
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
