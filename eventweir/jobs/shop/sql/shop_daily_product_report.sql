WITH carts AS (
    SELECT DISTINCT is_live, event_type, user_id, product_id, quantity, ts FROM (
        SELECT true AS is_live, *, sku AS product_id FROM cart_events
        UNION ALL SELECT false, *, regexp_replace(sku, '^files_', '') FROM cart_file_events)
    WHERE event_type IN ('AddToShoppingCartEvent', 'RemovedFromShoppingCartEvent') AND quantity >= 0
), counted AS (
    SELECT event_type, user_id, product_id, quantity, ts FROM carts
    QUALIFY is_live = bool_or(is_live) OVER (PARTITION BY event_type, user_id, product_id, ts)
    UNION ALL SELECT DISTINCT 'view', user_id, product_id, 0, ts FROM catalog_events
)
SELECT ts::DATE AS event_date, product_id, count(*) FILTER (event_type = 'view') AS views,
       sum(if(event_type = 'AddToShoppingCartEvent', quantity, 0))::BIGINT AS units_added,
       sum(if(event_type = 'RemovedFromShoppingCartEvent', quantity, 0))::BIGINT AS units_removed,
       count(DISTINCT user_id) AS shoppers
FROM counted WHERE ts IS NOT NULL AND user_id != '' AND product_id != ''
GROUP BY ALL
