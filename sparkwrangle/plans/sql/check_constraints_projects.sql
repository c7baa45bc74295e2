SELECT 'not_null' AS constraint_type, column_name, violations FROM (
  UNPIVOT (SELECT count_if(project_id IS NULL) AS project_id, count_if(project_name IS NULL) AS project_name,
                  count_if(project_type IS NULL) AS project_type, count_if(start_date IS NULL) AS start_date,
                  count_if(budget IS NULL) AS budget FROM projects)
  ON COLUMNS(*) INTO NAME column_name VALUE violations)
UNION ALL
SELECT 'unique', 'project_id', count(project_id) - count(DISTINCT project_id) FROM projects
UNION ALL
SELECT 'unique', 'project_name', count(project_name) - count(DISTINCT project_name) FROM projects
