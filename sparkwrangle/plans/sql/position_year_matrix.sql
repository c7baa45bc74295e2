, rows_axis AS (SELECT DISTINCT position FROM featured),
  cols_axis AS (SELECT DISTINCT start_year FROM featured),
  means AS (SELECT position, start_year, avg(salary) AS m FROM featured GROUP BY ALL)
SELECT r.position, c.start_year, coalesce(m.m, 0.0) AS mean_salary
FROM rows_axis r CROSS JOIN cols_axis c
LEFT JOIN means m ON m.position = r.position AND m.start_year = c.start_year
