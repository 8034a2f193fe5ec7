WITH paced AS (
    SELECT *, date_trunc('hour', ts) AS window_start,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id, date_trunc('hour', ts) ORDER BY ts) AS pause
    FROM cart_events
    WHERE ts IS NOT NULL
)
SELECT user_id, window_start, count(*) AS events, median(quantity::DOUBLE) AS median_quantity,
       max(pause) AS longest_pause_us
FROM paced
GROUP BY user_id, window_start
