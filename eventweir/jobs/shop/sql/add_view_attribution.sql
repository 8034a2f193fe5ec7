SELECT c.seq AS cart_seq, c.user_id, c.sku, v.seq AS view_seq, epoch_us(c.ts) - epoch_us(v.ts) AS delay_us
FROM cart_events c
LEFT JOIN catalog_events v
    ON v.user_id = c.user_id AND v.product_id = c.sku AND v.ts BETWEEN c.ts - INTERVAL 30 MINUTE AND c.ts
WHERE event_type = 'AddToShoppingCartEvent'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY v.ts DESC, v.seq DESC) = 1
