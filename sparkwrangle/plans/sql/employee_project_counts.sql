SELECT projects, count(*) AS employees FROM (
  SELECT e.employee_id, count(a.project_id) AS projects
  FROM employees e LEFT JOIN loaded_assignments a USING (employee_id) GROUP BY 1)
GROUP BY 1
