SELECT row_number() OVER arrival // 10 AS firing, seq,
       count(*) FILTER (event_type = 'PlayerRegistered') OVER arrival AS registrations
FROM server_events
WINDOW arrival AS (ORDER BY seq)
QUALIFY row_number() OVER arrival % 10 = 0
