SELECT CAST(row_number() OVER (ORDER BY flagged DESC, flag) AS INTEGER) AS rank, flag, flagged
FROM (
  UNPIVOT (SELECT count_if(issue_missing_name) AS issue_missing_name,
                  count_if(issue_missing_position) AS issue_missing_position,
                  count_if(issue_missing_start_date) AS issue_missing_start_date,
                  count_if(issue_missing_salary) AS issue_missing_salary,
                  count_if(issue_invalid_salary) AS issue_invalid_salary,
                  count_if(issue_invalid_start_date) AS issue_invalid_start_date
           FROM cleaned_flagged)
  ON COLUMNS(*) INTO NAME flag VALUE flagged)
