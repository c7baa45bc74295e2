SELECT (SELECT count(*) FROM employees) AS rows_before,
       (SELECT count(*) FROM loaded_employees) AS rows_after
