SELECT side, seq, count(*) FILTER (side = 'cart') OVER arrival AS carts,
       count(*) FILTER (side = 'view') OVER arrival AS views, carts * 100 / (carts + views) AS cart_percent
FROM (
    SELECT 'cart' AS side, seq, ingest_ts FROM cart_events
    UNION ALL SELECT 'view', seq, ingest_ts FROM catalog_events
)
WINDOW arrival AS (ORDER BY ingest_ts, side, seq)
