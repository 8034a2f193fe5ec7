SELECT c.seq AS cart_seq, v.seq AS view_seq, user_id, epoch_us(v.ts) - epoch_us(c.ts) AS offset_us
FROM cart_events c JOIN catalog_events v USING (user_id)
WHERE offset_us BETWEEN -5000000 AND 1000000
