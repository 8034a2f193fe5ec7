SELECT seq, user_id, best.seq AS best_seq, best.sku AS best_sku, best.quantity AS best_quantity
FROM (
    SELECT *, min({'rank': -quantity::BIGINT, 'seq': seq, 'sku': sku, 'quantity': quantity})
                  OVER (PARTITION BY user_id ORDER BY seq) AS best
    FROM cart_events
    WHERE event_type = 'AddToShoppingCartEvent' AND quantity IS NOT NULL
)
