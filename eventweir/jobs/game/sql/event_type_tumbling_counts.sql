SELECT event_type, time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end, count(*) AS events
FROM server_events
WHERE ts IS NOT NULL
GROUP BY event_type, window_start
