SELECT seq, unnest(generate_series(1, quantity))::INTEGER AS unit_no, sku
FROM cart_events
WHERE event_type = 'AddToShoppingCartEvent'
