SELECT seq, unnest(range(1, n))::INTEGER AS value FROM number_feed
