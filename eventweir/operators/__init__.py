"""DataFrame transformations parameterized by column names, keys and durations."""
