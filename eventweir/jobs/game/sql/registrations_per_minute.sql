SELECT date_trunc('minute', ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) FILTER (event_type = 'PlayerRegistered') AS registrations
FROM server_events
WHERE ts IS NOT NULL
GROUP BY window_start
