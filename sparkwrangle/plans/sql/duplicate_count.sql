SELECT 'employees' AS table_name, count(*) AS rows,
       count(*) - count(DISTINCT struct_pack(k := employee_id)) AS duplicate_rows FROM employees
UNION ALL
SELECT 'employee_feed', count(*), count(*) - count(DISTINCT struct_pack(k := employee_id)) FROM employee_feed
