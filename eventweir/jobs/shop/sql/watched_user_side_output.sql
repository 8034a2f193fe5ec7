SELECT if(user_id = 'guest_checkout', 'side', 'main') AS route, seq, event_type, user_id, sku, quantity, ts
FROM cart_events
