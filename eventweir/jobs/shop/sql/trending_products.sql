WITH totals AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMPTZ 'epoch') - to_minutes(back) AS window_start, sku,
           sum(quantity)::BIGINT AS units
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM cart_events)
    WHERE event_type = 'AddToShoppingCartEvent' AND sku IS NOT NULL AND ts IS NOT NULL AND quantity > 0
    GROUP BY window_start, sku
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY units DESC, sku))::INTEGER AS place,
       sku, units
FROM totals
QUALIFY place <= 3
