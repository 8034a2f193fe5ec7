WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY seq) + 4) // 5 AS firing
    FROM (SELECT seq, time_bucket(INTERVAL 5 SECOND, ingest_ts, TIMESTAMPTZ 'epoch') AS window_start FROM cart_events)
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, firing,
       min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS events
FROM numbered
GROUP BY window_start, firing
HAVING count(*) = 5
