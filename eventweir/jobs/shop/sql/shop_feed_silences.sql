SELECT feed, lag(ingest_ts) OVER (PARTITION BY feed ORDER BY ingest_ts) AS silent_from, ingest_ts AS silent_until,
       epoch_us(silent_until) - epoch_us(silent_from) AS duration_us
FROM (SELECT 'cart' AS feed, ingest_ts FROM cart_events UNION ALL SELECT 'view', ingest_ts FROM catalog_events)
QUALIFY duration_us > 600000000
