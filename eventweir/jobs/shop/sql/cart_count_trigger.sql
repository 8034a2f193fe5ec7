SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, seq,
       row_number() OVER (PARTITION BY window_start ORDER BY seq) AS events
FROM (SELECT seq, time_bucket(INTERVAL 5 SECOND, ingest_ts, TIMESTAMPTZ 'epoch') AS window_start FROM cart_events)
QUALIFY events % 5 = 0
