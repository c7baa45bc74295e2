SELECT f.employee_id, count(DISTINCT seq) AS sends,
       count(DISTINCT struct_pack(a := name, b := position, c := start_date, d := salary,
                                  e := department_id, g := is_dirty)) AS versions,
       min(seq) AS first_seq,
       bool_or(f.employee_id IN (SELECT employee_id FROM employees)) AS in_stored
FROM employee_feed f WHERE f.employee_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT seq) >= 2
