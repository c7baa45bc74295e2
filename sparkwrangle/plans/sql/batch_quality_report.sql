, raw AS (
  SELECT batch_id, count(*) AS rows,
         count_if(raw_salary IS NOT NULL AND salary IS NULL) AS bad_salary_text,
         count_if(raw_start_date IS NOT NULL AND start_date IS NULL) AS bad_date_text
  FROM staged_employee_feed GROUP BY batch_id),
  dist AS (
  SELECT batch_id, count(*) AS distinct_rows, count_if(employee_id IS NULL) AS null_keys,
         count_if(department_id IS NOT NULL
                  AND department_id NOT IN (SELECT department_id FROM departments)) AS unknown_departments
  FROM fb GROUP BY batch_id)
SELECT batch_id, rows, distinct_rows, bad_salary_text, bad_date_text, null_keys, unknown_departments,
       batch_id IN (SELECT batch_id FROM accepted_batches) AS accepted
FROM raw JOIN dist USING (batch_id)
