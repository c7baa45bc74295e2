SELECT department_name, position, count(*) AS employees, avg(salary) AS mean_salary
FROM cleaned_flagged WHERE department_name IS NOT NULL
GROUP BY department_name, position
