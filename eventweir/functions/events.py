"""Expressions for the ``event_type`` column of the input feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_event_type(*event_types: str) -> Column:
    """Return a predicate matching rows with any of the given event types."""
    return F.col("event_type").isin(*event_types)
