SELECT 'department' AS axis, CAST(row_number() OVER (ORDER BY label COLLATE "binary") AS INTEGER) AS ordinal, label
FROM (SELECT DISTINCT coalesce(department_name, 'Unknown') AS label FROM featured)
UNION ALL
SELECT 'position', CAST(row_number() OVER (ORDER BY label COLLATE "binary") AS INTEGER), label
FROM (SELECT DISTINCT position AS label FROM featured)
UNION ALL
SELECT 'start_year', CAST(row_number() OVER (ORDER BY y) AS INTEGER), CAST(y AS VARCHAR)
FROM (SELECT DISTINCT start_year AS y FROM featured)
