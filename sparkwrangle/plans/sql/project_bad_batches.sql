, bad AS (
  SELECT DISTINCT seq, batch_id,
         CASE WHEN project_name IS NULL THEN 'null_project_name'
              WHEN project_type IS NULL THEN 'null_project_type'
              WHEN start_date IS NULL THEN 'null_start_date'
              ELSE 'null_budget' END AS reason
  FROM staged_project_feed
  WHERE project_name IS NULL OR project_type IS NULL OR start_date IS NULL OR budget IS NULL)
SELECT batch_id, count(*) AS bad_rows, min(seq) AS first_bad_seq, arg_min(reason, seq) AS reason
FROM bad GROUP BY batch_id
