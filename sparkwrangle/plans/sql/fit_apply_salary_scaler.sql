SELECT DISTINCT f.seq, f.salary,
       CASE WHEN r.hi = r.lo THEN CASE WHEN f.salary IS NOT NULL THEN 0.0 END
            ELSE (f.salary - r.lo) / CAST(r.hi - r.lo AS DOUBLE) END AS salary_scaled,
       r.lo AS fit_min, r.hi AS fit_max
FROM staged_employee_feed f CROSS JOIN scale_range r
