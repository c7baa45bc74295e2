SELECT project_id, project_name, project_type, start_date, end_date, budget FROM projects ORDER BY project_id
