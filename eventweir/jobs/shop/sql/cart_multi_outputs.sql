WITH events AS (SELECT *, epoch_us(ingest_ts) - epoch_us(ts) AS delay FROM cart_events)
SELECT 'main' AS output_name, seq, user_id, quantity, NULL::BIGINT AS delay_us FROM events
WHERE event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent')
UNION ALL SELECT 'watched', seq, user_id, quantity, NULL FROM events WHERE user_id = 'guest_checkout'
UNION ALL SELECT 'large', seq, user_id, quantity, NULL FROM events
WHERE event_type = 'AddToShoppingCartEvent' AND quantity > 2
UNION ALL SELECT 'delayed', seq, user_id, NULL, delay FROM events WHERE delay > 500000
