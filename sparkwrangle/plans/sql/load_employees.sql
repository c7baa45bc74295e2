SELECT * FROM loaded_employees
