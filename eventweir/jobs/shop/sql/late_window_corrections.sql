WITH judged AS (
    SELECT time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress,
           coalesce(epoch_us(progress) - epoch_us(window_start) - 3000000, 0) AS overdue_us
    FROM cart_events
    WHERE ts IS NOT NULL
)
SELECT window_start, count(*) FILTER (overdue_us < 500000) AS on_time,
       count(*) FILTER (overdue_us >= 500000 AND overdue_us < 60500000) AS corrections,
       count(*) FILTER (overdue_us >= 60500000) AS too_late, on_time + corrections AS events
FROM judged
GROUP BY window_start
