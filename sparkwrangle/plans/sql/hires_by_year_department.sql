SELECT start_year, coalesce(department_name, 'Unknown') AS department_name, count(*) AS employees,
       avg(salary) AS mean_salary
FROM featured GROUP BY 1, 2
