"""Jobs that process a feed of integers."""
