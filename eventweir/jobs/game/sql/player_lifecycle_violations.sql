WITH steps AS (
    SELECT seq, player_id, event_type, lag(event_type) OVER (PARTITION BY player_id ORDER BY seq) AS previous_type
    FROM server_events
    WHERE player_id IS NOT NULL
      AND event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerIsLookingForAGame', 'PlayerOffline')
)
SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seq) AS violations
FROM steps
WHERE CASE event_type
    WHEN 'PlayerRegistered' THEN previous_type IS NULL
    WHEN 'PlayerOnline' THEN previous_type IN ('PlayerRegistered', 'PlayerOffline')
    ELSE previous_type IN ('PlayerOnline', 'PlayerIsLookingForAGame') END IS NOT TRUE
