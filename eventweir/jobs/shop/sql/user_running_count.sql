SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS events FROM cart_events
