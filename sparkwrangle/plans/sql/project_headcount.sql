, r AS (SELECT project_id, lower(regexp_replace(role_on_project,
           '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g')) AS role FROM loaded_assignments)
SELECT p.project_id, p.project_name, count(r.project_id) AS assignees,
       count_if(r.role = 'lead') AS leads, count_if(r.role = 'contributor') AS contributors,
       count_if(r.role = 'reviewer') AS reviewers
FROM projects p LEFT JOIN r USING (project_id) GROUP BY 1, 2
