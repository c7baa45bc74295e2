SELECT 'raw' AS stage, column_name, null_count FROM (
  UNPIVOT (SELECT count_if(employee_id IS NULL) AS employee_id, count_if(name IS NULL) AS name,
                  count_if(position IS NULL) AS position, count_if(start_date IS NULL) AS start_date,
                  count_if(salary IS NULL) AS salary, count_if(is_dirty IS NULL) AS is_dirty,
                  count_if(department_name IS NULL) AS department_name,
                  count_if(location IS NULL) AS location, count_if(budget IS NULL) AS budget
           FROM joined) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
UNION ALL
SELECT 'clean', column_name, null_count FROM (
  UNPIVOT (SELECT count_if(employee_id IS NULL) AS employee_id, count_if(name IS NULL) AS name,
                  count_if(position IS NULL) AS position, count_if(start_date IS NULL) AS start_date,
                  count_if(salary IS NULL) AS salary, count_if(is_dirty IS NULL) AS is_dirty,
                  count_if(department_name IS NULL) AS department_name,
                  count_if(location IS NULL) AS location, count_if(budget IS NULL) AS budget,
                  count_if(issue_missing_name IS NULL) AS issue_missing_name,
                  count_if(issue_missing_position IS NULL) AS issue_missing_position,
                  count_if(issue_missing_start_date IS NULL) AS issue_missing_start_date,
                  count_if(issue_missing_salary IS NULL) AS issue_missing_salary,
                  count_if(issue_invalid_salary IS NULL) AS issue_invalid_salary,
                  count_if(issue_invalid_start_date IS NULL) AS issue_invalid_start_date,
                  count_if(has_any_issue IS NULL) AS has_any_issue
           FROM cleaned_flagged) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
