, old AS (
  SELECT * FROM projects QUALIFY row_number() OVER (PARTITION BY project_name ORDER BY project_id) = 1),
compared AS (
  SELECT f.batch_id, o.project_id IS NOT NULL AS known, f.budget IS DISTINCT FROM o.budget AS budget,
         f.start_date IS DISTINCT FROM o.start_date AS start_date, f.end_date IS DISTINCT FROM o.end_date AS end_date
  FROM (SELECT DISTINCT ON (seq) * FROM staged_project_feed) f LEFT JOIN old o USING (project_name))
SELECT batch_id, count(*), count_if(known), count_if(known AND budget), count_if(known AND start_date),
       count_if(known AND end_date), count_if(known AND (budget OR start_date OR end_date))
FROM compared GROUP BY batch_id
