SELECT c.seq AS cart_seq, v.seq AS view_seq, user_id, c.ts AS cart_ts, v.ts AS view_ts
FROM cart_events c JOIN catalog_events v USING (user_id)
WHERE abs(epoch_us(v.ts) - epoch_us(c.ts)) < 2000000
