WITH cohorts AS (
    SELECT player_id, min(ts)::DATE AS cohort_date, count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_size
    FROM server_events
    WHERE event_type = 'PlayerRegistered' AND player_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY player_id
)
SELECT cohort_date, (ts::DATE - cohort_date)::INTEGER AS day_offset, cohort_size,
       count(DISTINCT player_id) AS active_players, active_players / cohort_size AS retention
FROM server_events JOIN cohorts USING (player_id)
WHERE event_type = 'PlayerOnline' AND ts::DATE >= cohort_date
GROUP BY cohort_date, day_offset, cohort_size
