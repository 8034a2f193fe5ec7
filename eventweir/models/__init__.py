"""Lightweight models stored as DataFrames, trained and applied with joins and aggregations."""
