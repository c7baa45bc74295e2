SELECT employee_id, salary FROM joined WHERE salary < 60000 OR salary > 200000
