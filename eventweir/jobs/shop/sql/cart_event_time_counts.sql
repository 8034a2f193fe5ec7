WITH judged AS (
    SELECT time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM cart_events
    WHERE ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS events
FROM judged
WHERE progress IS NULL OR progress < window_start + INTERVAL 3500 MILLISECOND
GROUP BY window_start
