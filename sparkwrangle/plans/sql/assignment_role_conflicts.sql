SELECT employee_id, project_id, count(DISTINCT seq) AS sends,
       count(DISTINCT struct_pack(r := role_on_project)) AS roles,
       arg_min_null(role_on_project, seq) AS kept_role, arg_max_null(role_on_project, seq) AS last_role
FROM assignment_feed WHERE employee_id IS NOT NULL AND project_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT struct_pack(r := role_on_project)) >= 2
