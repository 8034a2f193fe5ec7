SELECT c.seq AS cart_seq, v.seq AS view_seq, user_id, window_start, c.ts AS cart_ts, v.ts AS view_ts
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, ingest_ts, TIMESTAMPTZ 'epoch') AS window_start FROM cart_events) c
JOIN (SELECT *, time_bucket(INTERVAL 5 SECOND, ingest_ts, TIMESTAMPTZ 'epoch') AS window_start FROM catalog_events) v
    USING (user_id, window_start)
