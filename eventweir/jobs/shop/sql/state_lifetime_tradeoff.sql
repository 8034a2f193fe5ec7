WITH pauses AS (
    SELECT epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY user_id ORDER BY ingest_ts) AS pause
    FROM cart_events
)
SELECT seconds::DOUBLE AS lifetime_s, count(*) FILTER (pause < seconds * 1e6) AS found,
       count(*) FILTER (pause >= seconds * 1e6) AS expired,
       coalesce(sum(least(pause, seconds * 1e6)) FILTER (pause IS NOT NULL), 0) / 3.6e9 AS idle_hours
FROM (VALUES (60), (600), (3600), (86400), (604800)) lifetimes(seconds)
LEFT JOIN pauses ON pause IS NOT NULL
GROUP BY seconds
