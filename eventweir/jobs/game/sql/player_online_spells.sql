WITH changes AS (
    SELECT * FROM server_events
    WHERE player_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('PlayerOnline', 'PlayerOffline')
    QUALIFY event_type != lag(event_type, 1, 'PlayerOffline') OVER (PARTITION BY player_id ORDER BY ts, seq)
)
SELECT seq AS start_seq, player_id, ts AS online_ts,
       lead(ts) OVER (PARTITION BY player_id ORDER BY ts, seq) AS offline_ts,
       epoch_us(offline_ts) - epoch_us(ts) AS duration_us
FROM changes
QUALIFY event_type = 'PlayerOnline'
