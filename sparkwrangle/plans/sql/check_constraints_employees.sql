SELECT 'not_null' AS constraint_type, 'employee_id' AS column_name,
       count_if(employee_id IS NULL) AS violations, CAST(NULL AS BIGINT) AS first_key FROM employees
UNION ALL
SELECT 'unique', 'employee_id', coalesce(sum(n - 1), 0), min(employee_id)
FROM (SELECT employee_id, count(*) AS n FROM employees WHERE employee_id IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'foreign_key', 'department_id', count(*), min(employee_id) FROM employees
WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
