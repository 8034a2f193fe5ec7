WITH minutes AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT date_trunc('day', ts) AS day FROM server_events WHERE ts IS NOT NULL)
), counted AS (
    SELECT minute_start, count(seq) AS events, count(*) FILTER (event_type = 'PlayerRegistered') AS registrations
    FROM minutes LEFT JOIN server_events ON date_trunc('minute', ts) = minute_start
    GROUP BY minute_start
)
SELECT *, (sum(registrations) OVER (ORDER BY minute_start))::BIGINT AS registrations_so_far FROM counted
