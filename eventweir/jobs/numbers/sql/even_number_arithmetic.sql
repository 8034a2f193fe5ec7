SELECT seq, n, 2 * n::BIGINT AS doubled, abs(n::BIGINT) AS magnitude, greatest(n, 0) AS at_least_zero,
       n % 3 AS remainder, n / 3 AS third
FROM number_feed
WHERE n % 2 = 0
