SELECT time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') AS window_start,
       window_start + INTERVAL 3 SECOND AS window_end,
       count(*) FILTER (event_type = 'PlayerRegistered') AS registrations
FROM server_events
WHERE ts IS NOT NULL
GROUP BY window_start
