SELECT * FROM employee_versions
