SELECT is_dirty, has_any_issue, count(*) AS employees FROM cleaned_flagged GROUP BY 1, 2
