WITH versions AS (
    SELECT valid_from, arg_max(threshold, seq) AS value FROM thresholds WHERE threshold IS NOT NULL GROUP BY valid_from
)
SELECT seq, user_id, sku, quantity, coalesce(value, 0) AS threshold
FROM cart_events ASOF LEFT JOIN versions ON ingest_ts >= valid_from
WHERE event_type = 'AddToShoppingCartEvent' AND quantity > coalesce(value, 0)
