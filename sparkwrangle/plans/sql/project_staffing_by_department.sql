, j AS (
  SELECT a.employee_id, coalesce(d.department_name, 'Unknown') AS department_name, p.project_type,
         p.project_name, p.budget AS project_budget
  FROM loaded_assignments a JOIN employees e USING (employee_id)
  LEFT JOIN departments d ON e.department_id = d.department_id
  JOIN projects p ON p.project_id = a.project_id)
SELECT department_name, project_type, count(*) AS assignments, count(DISTINCT employee_id) AS employees,
       (SELECT CAST(sum(b) AS BIGINT) FROM (SELECT DISTINCT project_name, project_budget AS b FROM j j2
         WHERE j2.department_name = j.department_name AND j2.project_type = j.project_type)) AS project_budget_total
FROM j GROUP BY 1, 2
