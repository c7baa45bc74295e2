SELECT CAST(assigned_at AS DATE) AS day, count(*) AS assignments, count(DISTINCT employee_id) AS employees,
       count_if(project_id = 1) AS hot_project_rows
FROM (SELECT DISTINCT seq, employee_id, project_id, assigned_at FROM assignment_feed)
GROUP BY 1
