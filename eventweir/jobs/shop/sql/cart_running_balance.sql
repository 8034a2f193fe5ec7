-- A balance that stops at zero is the plain running sum, lifted by the deepest that this sum has gone below zero.
WITH summed AS (
    SELECT *, sum(if(event_type = 'AddToShoppingCartEvent', quantity, -quantity))
                  OVER (PARTITION BY user_id, sku ORDER BY seq) AS net
    FROM cart_events
    WHERE user_id IS NOT NULL AND sku IS NOT NULL AND quantity > 0
      AND event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent')
), lifted AS (
    SELECT *, greatest(0, -min(net) OVER (PARTITION BY user_id, sku ORDER BY seq)) AS lift FROM summed
)
SELECT seq, user_id, sku, (net + lift)::BIGINT AS balance,
       (lift - lag(lift, 1, 0) OVER (PARTITION BY user_id, sku ORDER BY seq))::BIGINT AS excess
FROM lifted
