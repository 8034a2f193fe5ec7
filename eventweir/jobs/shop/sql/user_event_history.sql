SELECT user_id, page, count(*)::INTEGER AS entries, string_agg(seq, ',' ORDER BY seq) AS history
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY seq) + 99) // 100 AS page FROM cart_events)
GROUP BY user_id, page
