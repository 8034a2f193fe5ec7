WITH contents AS (
    SELECT DISTINCT user_id, time_bucket(INTERVAL 5 SECOND, ts, TIMESTAMPTZ 'epoch') AS burst, sku
    FROM cart_events
    WHERE event_type = 'AddToShoppingCartEvent' AND user_id IS NOT NULL AND sku IS NOT NULL AND ts IS NOT NULL
), supported AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS support FROM contents
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets,
       count(*) * (SELECT count(DISTINCT (user_id, burst)) FROM contents) / (a.support * b.support) AS lift
FROM supported a JOIN supported b ON a.user_id = b.user_id AND a.burst = b.burst AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.support, b.support
HAVING count(*) >= 2
