, rows_axis AS (SELECT DISTINCT coalesce(department_name, 'Unknown') AS department_name FROM featured),
  cols_axis AS (SELECT DISTINCT position FROM featured),
  means AS (SELECT department_name, position, avg(salary) AS m FROM featured
            WHERE department_name IS NOT NULL GROUP BY ALL)
SELECT r.department_name, c.position, coalesce(m.m, 0.0) AS mean_salary
FROM rows_axis r CROSS JOIN cols_axis c
LEFT JOIN means m ON m.department_name = r.department_name AND m.position = c.position
