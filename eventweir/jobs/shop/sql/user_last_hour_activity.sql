WITH totals AS (
    SELECT seq, user_id, epoch_us(ingest_ts) AS at_us, coalesce(quantity, 0) AS quantity,
           dense_rank() OVER (ORDER BY user_id) AS user_no, row_number() OVER arrival AS place,
           sum(coalesce(quantity, 0)) OVER arrival AS total
    FROM cart_events
    WINDOW arrival AS (PARTITION BY user_id ORDER BY ingest_ts, seq)
), reaching AS (
    SELECT *, min(place) OVER (PARTITION BY user_no ORDER BY at_us RANGE 3599999999 PRECEDING) AS oldest_place
    FROM totals
)
SELECT r.seq, r.user_id, r.place - o.place + 1 AS entries, o.seq AS oldest_seq,
       (r.total - o.total + o.quantity)::BIGINT AS units
FROM reaching r JOIN totals o ON o.user_no = r.user_no AND o.place = r.oldest_place
