, raw AS (
  SELECT batch_id, count(*) AS rows,
         count_if(raw_budget IS NOT NULL AND budget IS NULL) AS bad_budget_text,
         count_if((raw_start_date IS NOT NULL AND start_date IS NULL)
                  OR (raw_end_date IS NOT NULL AND end_date IS NULL)) AS bad_date_text
  FROM staged_project_feed GROUP BY batch_id),
  dist AS (
  SELECT batch_id, count(*) AS distinct_rows,
         count_if(project_name IS NULL OR project_type IS NULL OR start_date IS NULL OR budget IS NULL)
           AS missing_required,
         count_if(project_name IN (SELECT project_name FROM projects)) AS stored_names
  FROM (SELECT DISTINCT seq, batch_id, project_name, project_type, start_date, budget FROM staged_project_feed)
  GROUP BY batch_id)
SELECT batch_id, rows, distinct_rows, bad_budget_text, bad_date_text, missing_required, stored_names,
       missing_required = 0 AS accepted
FROM raw JOIN dist USING (batch_id)
