SELECT seq, CASE
    WHEN event_type NOT IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent') THEN 'unknown_type'
    WHEN coalesce(user_id, '') = '' THEN 'no_user'
    WHEN coalesce(sku, '') = '' THEN 'no_sku'
    WHEN ts IS NULL THEN 'no_time'
    WHEN coalesce(quantity, -1) < 0 THEN 'bad_quantity'
    ELSE 'main'
END AS route
FROM cart_events
