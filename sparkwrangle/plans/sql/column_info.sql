SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, data_type, non_null, rows
FROM (VALUES (0, 'employee_id', 'bigint'), (1, 'name', 'string'), (2, 'position', 'string'),
             (3, 'start_date', 'date'), (4, 'salary', 'int'), (5, 'is_dirty', 'boolean'),
             (6, 'department_name', 'string'), (7, 'location', 'string'), (8, 'budget', 'int'))
       t(ordinal, column_name, data_type)
JOIN (UNPIVOT (SELECT count(employee_id) AS employee_id, count(name) AS name, count(position) AS position,
                      count(start_date) AS start_date, count(salary) AS salary, count(is_dirty) AS is_dirty,
                      count(department_name) AS department_name, count(location) AS location,
                      count(budget) AS budget FROM joined)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null) n USING (column_name)
CROSS JOIN (SELECT count(*) AS rows FROM joined) r
