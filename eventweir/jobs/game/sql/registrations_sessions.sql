WITH marked AS (
    SELECT *, ts > lag(ts) OVER (ORDER BY ts) + INTERVAL 1 SECOND AS opens FROM server_events WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (ORDER BY ts) AS burst FROM marked
)
SELECT min(ts) AS session_start, max(ts) + INTERVAL 1 SECOND AS session_end, count(*) AS events,
       count(*) FILTER (event_type = 'PlayerRegistered') AS registrations
FROM numbered
GROUP BY burst
