, work AS (
  SELECT l.employee_id, p.start_date, coalesce(p.end_date, DATE '9999-12-31') AS end_date
  FROM loaded_assignments l JOIN projects p USING (project_id) WHERE p.end_date IS NULL OR p.end_date >= p.start_date),
days AS (
  SELECT a.employee_id, a.start_date AS day, count(*) AS projects
  FROM (SELECT DISTINCT employee_id, start_date FROM work) a
  JOIN work b ON a.employee_id = b.employee_id AND a.start_date BETWEEN b.start_date AND b.end_date GROUP BY 1, 2)
SELECT employee_id, projects, day FROM days
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY projects DESC, day) = 1
