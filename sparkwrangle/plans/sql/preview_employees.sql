SELECT CAST(row_number() OVER (ORDER BY employee_id) AS INTEGER) AS rank,
       employee_id, name, position, start_date, salary
FROM joined ORDER BY employee_id LIMIT 5
