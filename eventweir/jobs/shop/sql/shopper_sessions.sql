WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT user_id, ts, event_type FROM cart_events UNION ALL SELECT user_id, ts, NULL FROM catalog_events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) - count(event_type) AS views,
       count(event_type) AS cart_rows, count(*) FILTER (event_type = 'AddToShoppingCartEvent') AS adds
FROM numbered
GROUP BY user_id, visit
