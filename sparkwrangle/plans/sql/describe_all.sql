, nums AS (
  SELECT column_name, CAST(value AS DOUBLE) AS value FROM (
    UNPIVOT (SELECT CAST(employee_id AS DOUBLE) AS employee_id, CAST(salary AS DOUBLE) AS salary,
                    CAST(budget AS DOUBLE) AS budget, CAST(start_year AS DOUBLE) AS start_year,
                    CAST(years_of_service AS DOUBLE) AS years_of_service,
                    CAST(salary_scaled AS DOUBLE) AS salary_scaled FROM featured)
    ON COLUMNS(*) INTO NAME column_name VALUE value)),
  num_stats AS (
  SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
         quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM nums GROUP BY column_name),
  texts AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT name, position, CAST(is_dirty AS VARCHAR) AS is_dirty, department_name, location,
                    CAST(issue_missing_name AS VARCHAR) AS issue_missing_name,
                    CAST(issue_missing_position AS VARCHAR) AS issue_missing_position,
                    CAST(issue_missing_start_date AS VARCHAR) AS issue_missing_start_date,
                    CAST(issue_missing_salary AS VARCHAR) AS issue_missing_salary,
                    CAST(issue_invalid_salary AS VARCHAR) AS issue_invalid_salary,
                    CAST(issue_invalid_start_date AS VARCHAR) AS issue_invalid_start_date,
                    CAST(has_any_issue AS VARCHAR) AS has_any_issue FROM featured)
    ON COLUMNS(*) INTO NAME column_name VALUE value)),
  text_counts AS (SELECT column_name, value, count(*) AS n FROM texts GROUP BY ALL),
  text_stats AS (
  SELECT column_name, sum(n) AS count, count(*) AS uniq,
         arg_min(value, (-n, value COLLATE "binary")) AS top, max(n) AS freq
  FROM text_counts GROUP BY column_name),
  text_cols(column_name) AS (VALUES ('name'), ('position'), ('is_dirty'), ('department_name'), ('location'),
         ('issue_missing_name'), ('issue_missing_position'), ('issue_missing_start_date'),
         ('issue_missing_salary'), ('issue_invalid_salary'), ('issue_invalid_start_date'), ('has_any_issue'))
SELECT column_name, count, mean, std, min, q25,
       q50, q75, max,
       CAST(NULL AS BIGINT) AS "unique", CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq,
       CAST(NULL AS DATE) AS min_date, CAST(NULL AS DATE) AS max_date
FROM num_stats
UNION ALL
SELECT c.column_name, coalesce(t.count, 0), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       coalesce(t.uniq, 0), t.top, t.freq, NULL, NULL
FROM text_cols c LEFT JOIN text_stats t USING (column_name)
UNION ALL
SELECT 'start_date', count(start_date), NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       min(start_date), max(start_date)
FROM featured
