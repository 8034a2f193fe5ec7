WITH counted AS (
    SELECT seq, e.user_id, t.event_type,
           count(*) FILTER (e.event_type = t.event_type) OVER (PARTITION BY e.user_id, t.event_type ORDER BY seq) AS n
    FROM cart_events e
    JOIN (SELECT DISTINCT user_id, event_type FROM cart_events) t ON e.user_id IS NOT DISTINCT FROM t.user_id
)
SELECT seq, user_id, string_agg(event_type || '=' || n, ', ' ORDER BY event_type) AS counts
FROM counted
WHERE n > 0
GROUP BY seq, user_id
