SELECT user_id, sku, sum(if(event_type = 'AddToShoppingCartEvent', quantity, -quantity))::BIGINT AS units,
       max(seq) AS last_seq
FROM cart_events
WHERE user_id IS NOT NULL AND sku IS NOT NULL AND quantity > 0
  AND event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent')
GROUP BY user_id, sku
HAVING units > 0
