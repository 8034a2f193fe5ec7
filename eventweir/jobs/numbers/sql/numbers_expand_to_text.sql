SELECT value, count(*) AS copies
FROM (SELECT unnest([n, n::BIGINT + 1]) AS value FROM number_feed WHERE n IS NOT NULL)
GROUP BY value
