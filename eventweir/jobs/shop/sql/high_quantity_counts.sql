SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS high_adds
FROM cart_events
WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 5
