SELECT coalesce(department_name, 'Unknown') AS department_name, count(*) AS employees,
       CAST(sum(salary) AS BIGINT) AS payroll, avg(salary) AS mean_salary,
       min(salary) AS min_salary, max(salary) AS max_salary,
       count_if(is_dirty) AS dirty_rows, count_if(has_any_issue) AS issue_rows
FROM cleaned_flagged GROUP BY 1
