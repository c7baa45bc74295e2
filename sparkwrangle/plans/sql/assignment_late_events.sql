, events AS (SELECT DISTINCT seq, assigned_at FROM assignment_feed),
ordered AS (
  SELECT assigned_at, lag(assigned_at) OVER (ORDER BY seq) AS before,
         max(assigned_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
  FROM events
)
SELECT CAST(assigned_at AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE before - assigned_at > INTERVAL 24 HOUR) AS late_events,
       CAST(ceil(greatest(coalesce(max(epoch_us(highest) - epoch_us(assigned_at)), 0), 0) / 1000000) AS BIGINT) AS watermark_seconds
FROM ordered GROUP BY 1
