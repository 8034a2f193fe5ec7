SELECT n::BIGINT AS n, count(*) AS copies FROM number_feed WHERE n % 3 = 0 AND n % 5 = 0 GROUP BY ALL
