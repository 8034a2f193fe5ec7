WITH offsets AS (
    SELECT topic, partition_id, log_offset, count(*) AS copies,
           coalesce(log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) - 1, 0)
               AS hole
    FROM topic_messages
    GROUP BY topic, partition_id, log_offset
)
SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS messages,
       sum(copies - 1)::BIGINT AS rereads, count(*) FILTER (hole > 0) AS gaps, sum(hole)::BIGINT AS missing,
       max(hole) AS longest_gap
FROM offsets
GROUP BY topic, partition_id
