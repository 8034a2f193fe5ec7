SELECT seq, event_type,
       CASE WHEN event_type IN ('GameStarted', 'GameFinished') THEN 'game|' || game_id
            WHEN event_type = 'PlayerIsLookingForAGame' THEN 'player|' || player_id
            WHEN event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline')
                THEN 'player|' || player_id || '|' || nickname
       END AS entity_id,
       epoch_ms(date_trunc('millisecond', ts)) AS epoch_ms,
       CASE WHEN event_type = 'GameStarted' THEN len(player_ids)::INTEGER END AS roster_size
FROM server_events
WHERE ts IS NOT NULL AND entity_id IS NOT NULL
