SELECT seq, user_id, sku, quantity,
       'User ' || coalesce(user_id, 'null') || ' attempting to purchase ' || quantity || ' items of '
           || coalesce(sku, 'null') || ' when threshold is 2' AS message
FROM cart_events
WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 2
