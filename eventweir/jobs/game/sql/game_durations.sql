WITH earliest AS (
    SELECT * FROM server_events
    WHERE game_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, event_type ORDER BY ts, seq) = 1
)
SELECT game_id, s.game_type, s.region_id, s.ts AS started_ts, f.ts AS finished_ts,
       CASE WHEN s.ts IS NULL THEN 'no_start' WHEN f.ts IS NULL THEN 'no_finish'
            WHEN f.ts < s.ts THEN 'reversed' ELSE 'complete' END AS status,
       CASE WHEN f.ts >= s.ts THEN epoch_us(f.ts) - epoch_us(s.ts) END AS duration_us
FROM (FROM earliest WHERE event_type = 'GameStarted') s
FULL JOIN (FROM earliest WHERE event_type = 'GameFinished') f USING (game_id)
