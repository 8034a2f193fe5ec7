SELECT seq, ts, progress - INTERVAL 501 MILLISECOND AS watermark, coalesce(ts <= watermark, false) AS behind,
       coalesce(
           time_bucket(INTERVAL 3 SECOND, ts, TIMESTAMPTZ 'epoch') + INTERVAL 2999 MILLISECOND <= watermark, false
       ) AS window_closed
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress
    FROM cart_events
)
