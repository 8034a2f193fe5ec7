SELECT time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start, event_type, count(*) AS events
FROM cart_events
WHERE window_start + INTERVAL 3500 MILLISECOND <= (SELECT max(ts) FROM cart_events)
GROUP BY window_start, event_type
