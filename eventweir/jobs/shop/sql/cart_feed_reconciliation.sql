WITH candidates AS (
    SELECT f.seq AS file_seq, min(l.seq) AS any_seq,
           min(l.seq) FILTER (l.quantity IS NOT DISTINCT FROM f.quantity) AS same_seq
    FROM cart_file_events f
    LEFT JOIN cart_events l ON l.event_type = f.event_type AND l.user_id = f.user_id AND l.ts = f.ts
        AND l.sku = if(starts_with(f.sku, 'files_'), f.sku[7:], f.sku)
    GROUP BY f.seq
)
SELECT file_seq,
       CASE WHEN same_seq IS NOT NULL THEN 'matched' WHEN any_seq IS NOT NULL THEN 'quantity_differs'
            ELSE 'file_only' END AS status,
       coalesce(same_seq, any_seq) AS live_seq
FROM candidates
