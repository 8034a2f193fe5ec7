"""Mergeable aggregates.

A measure computes a value per row and combines the values with an associative, commutative operation.
Merging partial results is therefore equivalent to aggregating the rows, so the same definition works for a
``groupBy``, a running total over a key split across tasks, and state persisted between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """A per-row input expression and the aggregate function applied to it. Nulls are ignored."""

    value: Column
    fold: Callable[[Column | str], Column]


Measures = Mapping[str, Measure]


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return Measure(increment.cast("long"), F.sum)


def total(value: Column | str) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(_to_column(value), F.sum)


def maximum(value: Column | str) -> Measure:
    """Return a measure for the maximum ``value``. A struct with a leading timestamp selects the latest record."""
    return Measure(_to_column(value), F.max)


def minimum(value: Column | str) -> Measure:
    """Return a measure for the minimum ``value``. A struct with a leading timestamp selects the earliest record."""
    return Measure(_to_column(value), F.min)


def input_exprs(measures: Measures) -> list[Column]:
    """Return each measure's per-row input expression, aliased to the measure name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def aggregate_exprs(measures: Measures) -> list[Column]:
    """Return aggregate expressions that compute the measures from raw rows."""
    return [
        measure.fold(measure.value).alias(name) for name, measure in measures.items()
    ]


def merge_exprs(measures: Measures) -> list[Column]:
    """Return aggregate expressions that merge per-row inputs or partial results."""
    return [measure.fold(name).alias(name) for name, measure in measures.items()]


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
