"""Output sinks for job results."""
