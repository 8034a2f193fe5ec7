SELECT seq, user_id, sku, ts + INTERVAL 1 HOUR AS alert_ts
FROM cart_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY event_type = 'AddToShoppingCartEvent'
    AND coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, seq), (SELECT max(ts) FROM cart_events)) > alert_ts
