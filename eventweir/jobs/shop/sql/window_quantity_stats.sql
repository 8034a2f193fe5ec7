SELECT date_trunc('minute', ts) AS window_start, count(*) AS adds, sum(quantity)::BIGINT AS units,
       avg(quantity) AS mean_quantity, var_pop(quantity) AS variance_quantity
FROM cart_events
WHERE event_type = 'AddToShoppingCartEvent' AND ts IS NOT NULL AND quantity IS NOT NULL
GROUP BY window_start
