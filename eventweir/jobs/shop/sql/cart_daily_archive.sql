SELECT ts::DATE AS event_date, count(*) AS events, count(*) FILTER (ingest_ts::DATE > ts::DATE) AS late_events,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM cart_events
GROUP BY event_date
