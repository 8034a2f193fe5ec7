SELECT *, coalesce(sum(events) OVER (
    ORDER BY minute_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
), 0)::BIGINT AS previous_hour_events
FROM (SELECT date_trunc('minute', ingest_ts) AS minute_start, count(*) AS events FROM cart_events GROUP BY ALL)
QUALIFY events >= 10 AND events * 12 > previous_hour_events
