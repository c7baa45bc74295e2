SELECT department_id, count(*) AS added FROM inserted GROUP BY department_id
