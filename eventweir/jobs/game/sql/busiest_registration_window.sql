SELECT date_trunc('second', ts) - to_seconds(back) AS window_start, window_start + INTERVAL 2 SECOND AS window_end,
       count(*) AS registrations
FROM (SELECT *, unnest([0, 1]) AS back FROM server_events WHERE ts IS NOT NULL AND event_type = 'PlayerRegistered')
GROUP BY window_start
ORDER BY registrations DESC, window_start
LIMIT 1
