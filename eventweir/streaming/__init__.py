"""Streaming query execution and operators that maintain state across micro-batches."""
