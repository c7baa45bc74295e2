SELECT batch_id, count(*) AS rows,
       count_if(epoch_us(received_at) - epoch_us(extracted_at) > 86400000000) AS late_rows,
       CAST(max(trunc((epoch_us(received_at) - epoch_us(extracted_at)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM (SELECT DISTINCT seq, batch_id, received_at, extracted_at FROM employee_feed) GROUP BY 1
