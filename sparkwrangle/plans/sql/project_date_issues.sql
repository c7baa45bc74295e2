SELECT project_id, project_name, start_date, end_date, CAST(start_date - end_date AS INTEGER) AS days_short
FROM projects WHERE end_date < start_date
