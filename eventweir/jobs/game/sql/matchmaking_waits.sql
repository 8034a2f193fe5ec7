WITH games AS (
    SELECT * FROM server_events
    WHERE event_type = 'GameStarted' AND game_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ts, seq) = 1
), seats AS (
    SELECT DISTINCT game_id, unnest(player_ids) AS player_id, game_type, ts FROM games
)
SELECT g.game_id, g.player_id, g.game_type, min(epoch_us(g.ts) - epoch_us(s.ts)) AS wait_us
FROM seats g
LEFT JOIN (FROM server_events WHERE event_type = 'PlayerIsLookingForAGame') s
    ON s.player_id = g.player_id AND s.game_type = g.game_type AND s.ts BETWEEN g.ts - INTERVAL 10 MINUTE AND g.ts
WHERE g.player_id IS NOT NULL
GROUP BY ALL
