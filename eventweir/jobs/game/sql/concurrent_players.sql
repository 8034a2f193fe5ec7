WITH kept AS (
    SELECT ts, event_type, lead(ts) OVER (PARTITION BY player_id ORDER BY ts, seq) AS next_ts
    FROM server_events
    WHERE player_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('PlayerOnline', 'PlayerOffline')
), changes AS (
    SELECT ts, (event_type = 'PlayerOnline')::INTEGER AS change FROM kept
    UNION ALL SELECT next_ts, -1 FROM kept WHERE event_type = 'PlayerOnline' AND next_ts IS NOT NULL
    UNION ALL SELECT date_trunc('minute', ts), 0 FROM kept
)
SELECT date_trunc('minute', ts) AS minute_start, max(online) AS peak_online, arg_max(online, ts) AS online_at_end
FROM (SELECT ts, (sum(change) OVER (ORDER BY ts))::BIGINT AS online FROM changes)
GROUP BY minute_start
