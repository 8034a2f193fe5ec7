SELECT 'live' AS feed, seq, event_type, user_id, sku, quantity, ts FROM cart_events
UNION ALL
SELECT 'files', seq, event_type, user_id, sku, quantity, ts FROM cart_file_events
