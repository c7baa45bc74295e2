SELECT position, count(*) AS employees, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM cleaned_flagged GROUP BY position
