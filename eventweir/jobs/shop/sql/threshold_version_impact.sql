WITH versions AS (
    SELECT valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to, arg_max(threshold, seq) AS threshold
    FROM thresholds
    WHERE threshold IS NOT NULL
    GROUP BY valid_from
)
SELECT valid_from, valid_to, threshold, count(seq) AS adds, count(*) FILTER (quantity > threshold) AS alerts,
       count(DISTINCT user_id) FILTER (quantity > threshold) AS alerted_users
FROM versions
LEFT JOIN (FROM cart_events WHERE event_type = 'AddToShoppingCartEvent')
    ON ingest_ts >= valid_from AND ingest_ts < coalesce(valid_to, 'infinity')
GROUP BY ALL
