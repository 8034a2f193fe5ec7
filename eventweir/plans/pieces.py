"""Range partitioning of hot keys into contiguous splits that can be processed in parallel.

A window partitioned by key sends all rows of a key to one task, and an unpartitioned window sends it the
whole table. Ordered operators partition by key and split instead, and propagate a small summary from each
split to the later ones. Split boundaries are sample quantiles, so they suit any distribution of the order
columns. They are embedded in the plan as literals, so split assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from eventweir.plans.sampling import (
    SAMPLES_PER_SPLIT,
    isin_literals,
    key_hash,
    get_shuffle_partitions,
    collect_sorted_sample,
)
from eventweir.plans.search import with_boundary_rank

SPLIT_COLUMN = "_piece"
TASK_COLUMN = "_task"


@dataclass(frozen=True)
class HotKeySplits:
    """Split boundaries for hot keys. Each entry in ``cuts`` is a key hash followed by order column values."""

    keys: Sequence[str]
    key_hash: str = "0L"
    order: Sequence[Column] = ()
    cuts: Sequence[tuple[int, ...]] = ()
    tasks: int = 1

    def is_split(self) -> Column:
        """Return a predicate matching keys with multiple splits. Requires only the key columns."""
        return isin_literals(self.key_hash, {boundary[0] for boundary in self.cuts})

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SPLIT_COLUMN``, which is non-decreasing in each key's sort order and 0 for unsplit keys."""
        split_key = F.when(self.is_split(), F.expr(self.key_hash))
        return with_boundary_rank(df, SPLIT_COLUMN, [split_key, *self.order], self.cuts)

    def spread(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_COLUMN`` and repartition by it, keeping each split together. Requires ``SPLIT_COLUMN``.

        A key's splits are assigned round-robin, since hashing would give some tasks several times their share.
        """
        partition_id = F.expr(
            f"int((pmod({self.key_hash}, {self.tasks}) + {SPLIT_COLUMN}) % {self.tasks})"
        )
        return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            self.tasks, TASK_COLUMN
        )


def plan_hot_key_splits(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> HotKeySplits:
    """Find boundaries for keys larger than one split. ``order_by`` columns must be non-null integers or timestamps."""
    hash_sql = key_hash(df, keys)
    order_exprs = [to_sortable_integer(df, column) for column in order_by]
    quantiles = collect_sorted_sample(df.select(F.expr(hash_sql), *order_exprs))[
        ::SAMPLES_PER_SPLIT
    ]
    boundaries = [
        current
        for previous, current in pairwise(quantiles)
        if previous[0] == current[0]
    ]
    return HotKeySplits(
        keys,
        hash_sql,
        order_exprs,
        boundaries,
        tasks=max(1, min(len(quantiles), get_shuffle_partitions(df))),
    )


def to_sortable_integer(df: DataFrame, column: str) -> Column:
    """Convert an integer or timestamp column to an integer expression with the same sort order."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, IntegralType):
        return F.col(column)
    raise TypeError(
        f"order column {column} must be an integer or a timestamp, not {data_type.simpleString()}"
    )
