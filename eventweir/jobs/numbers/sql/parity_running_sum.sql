SELECT seq, n, n % 2 = 0 AS is_even, (sum(n) OVER (PARTITION BY n % 2 = 0 ORDER BY seq))::BIGINT AS running_sum
FROM number_feed
WHERE n IS NOT NULL
