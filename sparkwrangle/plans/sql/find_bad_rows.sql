, bad AS (
  SELECT batch_id, seq, 'null_key' AS reason FROM fb WHERE employee_id IS NULL
  UNION ALL
  SELECT c.batch_id, c.seq, 'unknown_department' FROM cand c JOIN walk w ON w.k = c.k - 1
  WHERE NOT list_contains(w.ids, c.employee_id) AND c.department_id IS NOT NULL
    AND c.department_id NOT IN (SELECT department_id FROM departments)),
  per_batch AS (
  SELECT batch_id, count(*) AS bad_rows, min(seq) AS first_bad_seq, arg_min(reason, seq) AS reason
  FROM bad GROUP BY batch_id)
SELECT p.batch_id, p.bad_rows, p.first_bad_seq,
       (SELECT count(*) FROM fb WHERE fb.batch_id = p.batch_id AND fb.seq < p.first_bad_seq) AS first_bad_index,
       p.reason
FROM per_batch p
