SELECT seq, event_type, user_id, sku, quantity, ts
FROM cart_events
QUALIFY ts IS NULL OR seq = min(seq) OVER (PARTITION BY event_type, user_id, sku, quantity, ts)
