, on_project AS (
  SELECT l.employee_id, l.project_id, c.salary, unnest(generate_series(
    greatest(p.start_date, c.start_date)::TIMESTAMP, least(coalesce(p.end_date, DATE '2025-12-31'), DATE '2025-12-31')::TIMESTAMP,
    INTERVAL 1 DAY)) AS day
  FROM loaded_assignments l JOIN projects p USING (project_id) JOIN cleaned_flagged c USING (employee_id)),
shares AS (SELECT project_id, salary, 1.0::DOUBLE / count(*) OVER (PARTITION BY employee_id, day) AS share FROM on_project),
costs AS (SELECT project_id, sum(share) AS days, sum(share * salary / 365.25::DOUBLE) AS cost FROM shares GROUP BY 1)
SELECT project_id, project_name, coalesce(days, 0.0)::DOUBLE, coalesce(cost, 0.0)::DOUBLE, budget,
  CASE WHEN budget != 0 THEN coalesce(cost, 0.0)::DOUBLE / budget END
FROM projects LEFT JOIN costs USING (project_id)
