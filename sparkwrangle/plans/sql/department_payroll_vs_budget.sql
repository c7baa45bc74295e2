, per_dept AS (
  SELECT e.department_id, count(*) AS employees, CAST(sum(c.salary) AS BIGINT) AS payroll
  FROM cleaned_flagged c JOIN employees e USING (employee_id)
  WHERE e.department_id IS NOT NULL GROUP BY 1)
SELECT d.department_id, d.department_name, d.budget,
       CAST(coalesce(p.employees, 0) AS BIGINT) AS employees, CAST(coalesce(p.payroll, 0) AS BIGINT) AS payroll,
       CASE WHEN d.budget <> 0 THEN coalesce(p.payroll, 0) / CAST(d.budget AS DOUBLE) END AS payroll_to_budget
FROM departments d LEFT JOIN per_dept p USING (department_id)
