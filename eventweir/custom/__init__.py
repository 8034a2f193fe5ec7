"""Extension points for user-defined Python code. Rows are partitioned and sorted by Spark and passed via Arrow."""
