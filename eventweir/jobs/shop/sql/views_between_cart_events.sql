WITH merged AS (
    SELECT false AS is_view, seq, user_id, ingest_ts, NULL AS product_id FROM cart_events
    UNION ALL SELECT true, seq, user_id, ingest_ts, product_id FROM catalog_events
), numbered AS (
    SELECT *, count(*) FILTER (NOT is_view) OVER (PARTITION BY user_id ORDER BY ingest_ts, is_view, seq)
                  + is_view::INTEGER AS cart_no
    FROM merged
    WHERE user_id IS NOT NULL
)
SELECT max(seq) FILTER (NOT is_view) AS seq, user_id, count(*) FILTER (is_view) AS views,
       last(product_id ORDER BY ingest_ts, seq) FILTER (is_view) AS last_product_id
FROM numbered
GROUP BY user_id, cart_no
HAVING NOT bool_and(is_view)
