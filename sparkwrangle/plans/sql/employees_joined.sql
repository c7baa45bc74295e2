SELECT * FROM joined ORDER BY employee_id
