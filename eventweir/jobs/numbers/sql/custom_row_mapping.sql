SELECT seq, n, 10 * n::BIGINT AS scaled FROM number_feed
