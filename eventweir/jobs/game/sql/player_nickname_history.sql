WITH sightings AS (
    SELECT player_id, arg_max(nickname, seq) AS nickname, ts AS valid_from FROM server_events
    WHERE player_id IS NOT NULL AND nickname IS NOT NULL AND ts IS NOT NULL
      AND event_type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline')
    GROUP BY player_id, ts
), openings AS (
    SELECT * FROM sightings
    QUALIFY nickname IS DISTINCT FROM lag(nickname) OVER (PARTITION BY player_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY player_id ORDER BY valid_from) AS valid_to FROM openings
