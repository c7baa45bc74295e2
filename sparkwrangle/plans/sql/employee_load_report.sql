, per AS (
  SELECT batch_id, count(*) AS distinct_rows, count_if(employee_id IS NULL) AS null_keys,
         count(employee_id) - count(DISTINCT employee_id) AS repeated_ids,
         count(DISTINCT CASE WHEN employee_id IN (SELECT employee_id FROM employees) THEN employee_id END)
           AS stored_ids
  FROM fb GROUP BY batch_id),
  ins AS (
  SELECT batch_id, count(*) AS inserted FROM (
    SELECT employee_id, min(batch_id) AS batch_id FROM cand
    WHERE batch_id IN (SELECT batch_id FROM accepted_batches) GROUP BY employee_id)
  GROUP BY batch_id),
  fresh AS (SELECT batch_id, count(*) AS n FROM cand GROUP BY batch_id)
SELECT per.batch_id, per.distinct_rows, per.null_keys, per.repeated_ids, per.stored_ids,
       CAST(coalesce(ins.inserted, 0) AS BIGINT) AS inserted,
       CAST(CASE WHEN per.batch_id IN (SELECT batch_id FROM accepted_batches)
                 THEN coalesce(fresh.n, 0) - coalesce(ins.inserted, 0) ELSE 0 END AS BIGINT) AS inserted_earlier,
       per.batch_id IN (SELECT batch_id FROM accepted_batches) AS accepted
FROM per LEFT JOIN ins USING (batch_id) LEFT JOIN fresh USING (batch_id)
