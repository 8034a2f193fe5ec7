SELECT date_trunc('second', ts) - to_seconds(back) AS window_start, window_start + INTERVAL 3 SECOND AS window_end,
       count(*) FILTER (event_type = 'PlayerRegistered') AS registrations
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM server_events WHERE ts IS NOT NULL)
GROUP BY window_start
