WITH flagged AS (
    SELECT product_id, EXISTS (
        FROM cart_events c
        WHERE event_type = 'AddToShoppingCartEvent' AND c.user_id = v.user_id AND c.sku = v.product_id
          AND c.ts BETWEEN v.ts AND v.ts + INTERVAL 60 SECOND
    ) AS is_converted
    FROM catalog_events v
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
)
SELECT product_id, count(*) AS views, count(*) FILTER (is_converted) AS converted, converted / views AS conversion_rate
FROM flagged
GROUP BY product_id
