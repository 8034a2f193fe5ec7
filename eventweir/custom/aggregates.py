"""User-defined mergeable aggregates. Rows are pre-aggregated map-side, so only accumulators are shuffled."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.custom.records import Schema, as_struct, map_tuples, make_record_factory
from eventweir.functions import measures as M

MAX_OPEN_ACCUMULATORS = 100_000


class Aggregate(ABC):
    """Base class for user-defined aggregates. Accumulators and results are tuples matching their schemas."""

    accumulator_schema: Schema
    result_schema: Schema

    @abstractmethod
    def create(self) -> tuple:
        """Create an empty accumulator."""

    @abstractmethod
    def add(self, accumulator: tuple, row: tuple) -> tuple:
        """Return the accumulator updated with ``row``, a named tuple of the non-key columns."""

    @abstractmethod
    def merge(self, left: tuple, right: tuple) -> tuple:
        """Merge two accumulators. Must be associative and commutative."""

    @abstractmethod
    def result(self, accumulator: tuple) -> tuple:
        """Compute the final result from an accumulator."""


@dataclass(frozen=True)
class ColumnAggregate:
    """An aggregate that runs in the JVM. ``measures`` define the accumulator, and ``result`` is derived from them."""

    measures: M.Measures
    result: Sequence[Column]


def aggregate_with(
    rows: DataFrame, keys: Sequence[str], aggregate: Aggregate | ColumnAggregate
) -> DataFrame:
    """Group a table by ``keys`` and return each group's keys and ``aggregate`` result. Requires at least one key."""
    return aggregate_with_state(rows, keys, aggregate).drop("accumulator")


def aggregate_with_state(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Aggregate | ColumnAggregate,
    *,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Like ``aggregate_with``, but also return each ``accumulator`` and merge in prior ones from ``carried``."""
    if isinstance(aggregate, ColumnAggregate):
        inputs_df = rows.select(*keys, *M.input_exprs(aggregate.measures))
        if carried is not None:
            inputs_df = inputs_df.unionByName(carried.select(*keys, "accumulator.*"))
        merged_df = inputs_df.groupBy(*keys).agg(*M.merge_exprs(aggregate.measures))
        return merged_df.select(
            *keys, F.struct(*aggregate.measures).alias("accumulator"), *aggregate.result
        )

    value_cols = [name for name in rows.columns if name not in keys]
    num_keys = len(keys)
    partial_schema = StructType([rows.schema[key] for key in keys])
    partial_schema.add("accumulator", as_struct(aggregate.accumulator_schema))

    def aggregate_partition(tuples):
        make_record = make_record_factory(value_cols)
        accumulators = {}
        for row in tuples:
            key = row[:num_keys]
            accumulator = (
                accumulators[key] if key in accumulators else aggregate.create()
            )
            accumulators[key] = aggregate.add(accumulator, make_record(row[num_keys:]))
            if len(accumulators) >= MAX_OPEN_ACCUMULATORS:
                yield from (
                    (*key, accumulator) for key, accumulator in accumulators.items()
                )
                accumulators.clear()
        yield from ((*key, accumulator) for key, accumulator in accumulators.items())

    def merge_partials(tuples):
        for key, group_rows in groupby(tuples, itemgetter(slice(num_keys))):
            accumulator = reduce(
                aggregate.merge, (tuple(row[num_keys].values()) for row in group_rows)
            )
            yield *key, accumulator, *aggregate.result(accumulator)

    partials_df = map_tuples(
        rows.select(*keys, *value_cols), aggregate_partition, partial_schema
    )
    if carried is not None:
        partials_df = partials_df.unionByName(carried.select(*keys, "accumulator"))
    result_schema = StructType([*partial_schema, *as_struct(aggregate.result_schema)])
    return map_tuples(
        partials_df.repartition(*keys).sortWithinPartitions(*keys),
        merge_partials,
        result_schema,
    )
