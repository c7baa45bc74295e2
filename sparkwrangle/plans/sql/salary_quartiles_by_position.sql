SELECT position, count(*) AS employees, quantile_cont(salary, 0.25) AS q25,
       quantile_cont(salary, 0.5) AS q50, quantile_cont(salary, 0.75) AS q75
FROM cleaned_flagged GROUP BY position
