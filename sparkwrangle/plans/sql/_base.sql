-- Shared CTEs: employees joined to departments, cleaned, and with features; the typed
-- feeds; and the employee load, applied batch by batch with a recursive walk.
-- Strip set: Unicode White_Space plus the ASCII separators 0x1c-0x1f.
joined AS (
  SELECT e.employee_id, e.name, e.position, e.start_date, e.salary, e.is_dirty,
         d.department_name, d.location, d.budget
  FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
),
clean_stats AS (
  SELECT
    (SELECT quantile_cont(salary, 0.5) FROM joined WHERE salary BETWEEN 60000 AND 200000) AS med,
    (SELECT start_date FROM joined
      WHERE start_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
      GROUP BY start_date ORDER BY count(*) DESC, start_date LIMIT 1) AS mode_date
),
cleaned AS (
  SELECT j.employee_id,
         coalesce(j.name, 'Unknown') AS name,
         array_to_string(list_transform(
           regexp_extract_all(regexp_replace(coalesce(j.position, 'Unknown'),
             '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
             '', 'g'), '(\pL+|\PL+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS position,
         CASE WHEN j.start_date BETWEEN DATE '2015-01-01' AND DATE '2024-12-31' THEN j.start_date
              ELSE coalesce(s.mode_date, DATE '2019-01-01') END AS start_date,
         CASE WHEN j.salary BETWEEN 60000 AND 200000 THEN j.salary
              ELSE CAST(trunc(s.med) AS INTEGER) END AS salary,
         j.is_dirty, j.department_name, j.location, j.budget,
         j.name IS NULL AS issue_missing_name,
         j.position IS NULL AS issue_missing_position,
         j.start_date IS NULL AS issue_missing_start_date,
         j.salary IS NULL AS issue_missing_salary,
         coalesce(j.salary NOT BETWEEN 60000 AND 200000, false) AS issue_invalid_salary,
         coalesce(j.start_date NOT BETWEEN DATE '2015-01-01' AND DATE '2024-12-31', false) AS issue_invalid_start_date
  FROM joined j CROSS JOIN clean_stats s
),
cleaned_flagged AS (
  SELECT *, (issue_missing_name OR issue_missing_position OR issue_missing_start_date
             OR issue_missing_salary OR issue_invalid_salary OR issue_invalid_start_date) AS has_any_issue
  FROM cleaned
),
scale_range AS (SELECT min(salary) AS lo, max(salary) AS hi FROM cleaned_flagged),
featured AS (
  SELECT c.*, CAST(year(c.start_date) AS INTEGER) AS start_year,
         round((DATE '2026-01-01' - c.start_date) / 365.25, 2) + 0.0 AS years_of_service,
         CASE WHEN r.hi = r.lo THEN 0.0 ELSE (c.salary - r.lo) / CAST(r.hi - r.lo AS DOUBLE) END AS salary_scaled
  FROM cleaned_flagged c CROSS JOIN scale_range r
),
staged_employee_feed AS (
  SELECT seq, batch_id,
    CASE WHEN employee_id > 2147483647 THEN 2147483647 WHEN employee_id < -2147483648 THEN -2147483648
         ELSE employee_id END AS employee_id,
    name, position, start_date AS raw_start_date, salary AS raw_salary,
    CASE WHEN regexp_matches(sd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$')
           OR regexp_matches(sd, '^[0-9]{4}/[0-9]{2}/[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$')
         THEN TRY_CAST(replace(substr(sd, 1, 10), '/', '-') AS DATE) END AS start_date,
    CAST(CASE WHEN sal > 2147483647 THEN 2147483647 WHEN sal < -2147483648 THEN -2147483648
              ELSE sal END AS INTEGER) AS salary,
    CAST(department_id AS INTEGER) AS department_id,
    coalesce(is_dirty, false) AS is_dirty
  FROM (
    SELECT *,
      regexp_replace(start_date, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sd,
      CASE WHEN regexp_matches(st, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
           THEN coalesce(CAST(round(TRY_CAST(st AS DECIMAL(38, 9)), 0) AS DOUBLE), round(TRY_CAST(st AS DOUBLE), 0)) END AS sal
    FROM (SELECT *, regexp_replace(salary, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS st
          FROM employee_feed) f0
  ) f
),
loaded_assignments AS (
  SELECT employee_id, project_id, arg_min_null(role_on_project, seq) AS role_on_project
  FROM assignment_feed
  WHERE employee_id IN (SELECT employee_id FROM employees)
    AND project_id IN (SELECT project_id FROM projects)
  GROUP BY employee_id, project_id
),
staged_project_feed AS (
  SELECT seq, batch_id, project_name, project_type,
    start_date AS raw_start_date, end_date AS raw_end_date, budget AS raw_budget,
    CASE WHEN regexp_matches(sd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$') OR regexp_matches(sd, '^[0-9]{4}/[0-9]{2}/[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$')
         THEN TRY_CAST(replace(substr(sd, 1, 10), '/', '-') AS DATE) END AS start_date,
    CASE WHEN regexp_matches(ed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$') OR regexp_matches(ed, '^[0-9]{4}/[0-9]{2}/[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$')
         THEN TRY_CAST(replace(substr(ed, 1, 10), '/', '-') AS DATE) END AS end_date,
    CAST(CASE WHEN bud BETWEEN -2147483648 AND 2147483647 THEN bud END AS INTEGER) AS budget
  FROM (
    SELECT *,
      CASE WHEN regexp_matches(bt, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
           THEN coalesce(CAST(round(TRY_CAST(bt AS DECIMAL(38, 9)), 0) AS DOUBLE), round(TRY_CAST(bt AS DOUBLE), 0)) END AS bud
    FROM (SELECT *,
            regexp_replace(start_date, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS sd,
            regexp_replace(end_date, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ed,
            regexp_replace(budget, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS bt
          FROM project_feed) p0
  ) p
),
-- The employee load: batches in order, carrying the inserted ids and accepted batches.
fb AS (SELECT DISTINCT seq, batch_id, employee_id, name, position, start_date, salary, department_id, is_dirty
       FROM staged_employee_feed),
bk AS (SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id) AS INTEGER) AS k
       FROM (SELECT DISTINCT batch_id FROM fb)),
null_batches AS (SELECT DISTINCT batch_id FROM fb WHERE employee_id IS NULL),
cand AS (
  SELECT bk.k, c.batch_id, c.employee_id, c.seq, c.department_id
  FROM (SELECT batch_id, employee_id, min(seq) AS seq, arg_min_null(department_id, seq) AS department_id
        FROM fb WHERE employee_id IS NOT NULL
          AND employee_id NOT IN (SELECT employee_id FROM employees)
        GROUP BY batch_id, employee_id) c JOIN bk USING (batch_id)),
walk(k, ids, acc) AS (
  SELECT 0, CAST([] AS BIGINT[]), CAST([] AS BIGINT[])
  UNION ALL
  SELECT w.k + 1,
         CASE WHEN s.bad THEN w.ids ELSE list_concat(w.ids, s.new_ids) END,
         CASE WHEN s.bad THEN w.acc ELSE list_append(w.acc, s.b) END
  FROM walk w, LATERAL (
    SELECT (SELECT batch_id FROM bk WHERE bk.k = w.k + 1) AS b,
           (EXISTS (SELECT 1 FROM null_batches n JOIN bk USING (batch_id) WHERE bk.k = w.k + 1)
            OR EXISTS (SELECT 1 FROM cand c WHERE c.k = w.k + 1 AND NOT list_contains(w.ids, c.employee_id)
                       AND c.department_id IS NOT NULL
                       AND c.department_id NOT IN (SELECT department_id FROM departments))) AS bad,
           (SELECT coalesce(list(c.employee_id), CAST([] AS BIGINT[])) FROM cand c
             WHERE c.k = w.k + 1 AND NOT list_contains(w.ids, c.employee_id)) AS new_ids) s
  WHERE w.k < (SELECT max(k) FROM bk)),
final_state AS (SELECT ids, acc FROM walk ORDER BY k DESC LIMIT 1),
accepted_batches AS (SELECT unnest(acc) AS batch_id FROM final_state),
inserted AS (
  SELECT f.employee_id, f.name, f.position, f.start_date, f.salary, f.department_id, f.is_dirty
  FROM (SELECT c.employee_id, min(c.batch_id) AS batch_id FROM cand c
        WHERE c.batch_id IN (SELECT batch_id FROM accepted_batches) GROUP BY 1) first_batch
  JOIN cand c USING (employee_id, batch_id)
  JOIN fb f ON f.seq = c.seq),
loaded_employees AS (
  SELECT employee_id, name, position, start_date, salary, department_id, is_dirty FROM employees
  UNION ALL SELECT * FROM inserted),
-- Versions of each employee: the stored row, then the feed's rows by extraction time.
version_rows AS (
  SELECT employee_id, CAST(NULL AS TIMESTAMPTZ) AS valid_from, -1 AS seq, name, position, start_date, salary,
         department_id, is_dirty FROM employees
  UNION ALL
  SELECT s.employee_id, f.extracted_at, s.seq, s.name, s.position, s.start_date, s.salary, s.department_id, s.is_dirty
  FROM fb s JOIN (SELECT DISTINCT seq, extracted_at FROM employee_feed) f USING (seq) WHERE s.employee_id IS NOT NULL),
last_of_instant AS (
  SELECT * FROM version_rows QUALIFY row_number() OVER (PARTITION BY employee_id, valid_from ORDER BY seq DESC,
    name DESC NULLS LAST, position DESC NULLS LAST, start_date DESC NULLS LAST, salary DESC NULLS LAST,
    department_id DESC NULLS LAST, is_dirty DESC NULLS LAST) = 1),
version_changes AS (
  SELECT * FROM last_of_instant
  WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR position IS DISTINCT FROM lag(position) OVER w
    OR start_date IS DISTINCT FROM lag(start_date) OVER w OR salary IS DISTINCT FROM lag(salary) OVER w
    OR department_id IS DISTINCT FROM lag(department_id) OVER w OR is_dirty IS DISTINCT FROM lag(is_dirty) OVER w),
employee_versions AS (
  SELECT employee_id, valid_from, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST) AS valid_to,
         name, position, start_date, salary, department_id, is_dirty FROM version_changes)
