SELECT time_bucket(INTERVAL 3 SECOND, ingest_ts, TIMESTAMPTZ 'epoch') AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end, count(*) AS events
FROM cart_events
GROUP BY window_start
