WITH versions AS (
    SELECT if(seq % 2 = 0, 'add-limit', 'remove-limit') AS name, valid_from, arg_max(coalesce(threshold, 0), seq) AS value
    FROM thresholds GROUP BY ALL
), events AS (
    SELECT *, if(event_type = 'AddToShoppingCartEvent', 'add-limit', 'remove-limit') AS rule_name FROM cart_events
    WHERE event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent')
)
SELECT seq, user_id, sku, quantity, rule_name, coalesce(value, 0) AS threshold
FROM events ASOF LEFT JOIN versions ON rule_name = name AND ingest_ts >= valid_from
WHERE quantity > coalesce(value, 0)
