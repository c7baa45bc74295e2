SELECT coalesce(department_name, 'Unknown') AS department_name, count(*) AS employees,
       sum(CAST(round(years_of_service * 100) AS BIGINT)) / (count(years_of_service) * 100.0) AS mean_years,
       min(years_of_service) AS min_years, max(years_of_service) AS max_years
FROM featured GROUP BY 1
