SELECT player_id, last(event_type ORDER BY ts, seq) AS last_event_type, max(ts) AS last_ts,
       last(nickname ORDER BY ts, seq) FILTER (nickname IS NOT NULL) AS nickname,
       min(ts) FILTER (event_type = 'PlayerRegistered') AS registered_ts
FROM server_events
WHERE player_id IS NOT NULL AND ts IS NOT NULL
  AND event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
GROUP BY player_id
