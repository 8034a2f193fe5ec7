WITH registered AS (
    SELECT player_id AS id, min(ts) AS registered_at
    FROM server_events
    WHERE event_type = 'PlayerRegistered' AND player_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY id
), online AS (
    SELECT *, (SELECT min(ts) FROM server_events
               WHERE event_type = 'PlayerOnline' AND player_id = id AND ts >= registered_at) AS online_at
    FROM registered
), searching AS (
    SELECT *, (SELECT min(ts) FROM server_events
               WHERE event_type = 'PlayerIsLookingForAGame' AND player_id = id AND ts >= online_at) AS searched_at
    FROM online
), seats AS (
    SELECT unnest(player_ids) AS player_id, ts FROM server_events WHERE event_type = 'GameStarted'
), playing AS (
    SELECT *, (SELECT min(ts) FROM seats WHERE player_id = id AND ts >= searched_at) AS played_at FROM searching
)
SELECT registered_at::DATE AS cohort_date, count(*) AS registered, count(online_at) AS came_online,
       count(searched_at) AS searched, count(played_at) AS played
FROM playing
GROUP BY cohort_date
