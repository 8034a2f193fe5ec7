WITH parsed AS (
    SELECT DISTINCT file_name, line_no, regexp_extract(
        line_text,
        '(?s)^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?)Z (\w+) (game|player)\|'
            || '([0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})(?:(\|)(.*))?$',
        ['time', 'type', 'entity', 'id', 'bar', 'nick']) AS part
    FROM server_log_lines
)
SELECT file_name, line_no, try_cast(part.time AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts, part.type AS event_type,
       part.id AS entity_uuid, CASE WHEN part.bar = '|' THEN part.nick END AS nickname
FROM parsed
WHERE ts IS NOT NULL AND CASE part.entity || part.bar
    WHEN 'game' THEN part.type IN ('GameStarted', 'GameFinished')
    WHEN 'player' THEN part.type = 'PlayerIsLookingForAGame'
    WHEN 'player|' THEN part.type IN ('PlayerRegistered', 'PlayerOnline', 'PlayerOffline')
END
