"""Jobs that move records between topics, files, databases and custom connectors."""
