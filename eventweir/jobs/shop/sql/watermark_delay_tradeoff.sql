WITH judged AS (
    SELECT time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM cart_events
    WHERE ts IS NOT NULL
)
SELECT delay_ms, (SELECT count(*) FROM judged) - count(window_start) AS kept, count(window_start) AS dropped,
       count(DISTINCT window_start) AS windows_affected
FROM (VALUES (0), (500), (2000), (10000), (60000)) delays(delay_ms)
LEFT JOIN judged ON epoch_us(progress) - epoch_us(window_start) >= (3000 + delay_ms) * 1000
GROUP BY delay_ms
