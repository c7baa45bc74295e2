SELECT seq, batch_id, project_name, project_type, start_date, end_date, budget
FROM staged_project_feed
