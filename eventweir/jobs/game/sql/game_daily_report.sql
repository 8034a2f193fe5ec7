WITH games AS (
    SELECT *, if(finished_ts >= ts, (epoch_us(finished_ts) - epoch_us(ts)) / 1e6, NULL) AS seconds
    FROM (SELECT * FROM server_events WHERE event_type = 'GameStarted' AND game_id IS NOT NULL AND ts IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ts, seq) = 1)
    LEFT JOIN (SELECT game_id, min(ts) AS finished_ts FROM server_events WHERE event_type = 'GameFinished' GROUP BY 1)
    USING (game_id)
), cells AS (
    SELECT ts::DATE AS game_date, unnest(['all', 'region_id', 'map_id', 'game_type']) AS dimension,
           unnest([NULL, region_id, map_id, game_type]) AS dimension_value, player_ids, seconds
    FROM games
)
SELECT game_date, dimension, dimension_value, count(*) AS games, count(seconds) AS complete_games,
       len(list_distinct(flatten(list(player_ids)))) AS players, avg(seconds) AS mean_seconds
FROM cells GROUP BY ALL
