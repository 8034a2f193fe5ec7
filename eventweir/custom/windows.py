"""User-defined transforms over all rows of each key and window, for results that can't be computed incrementally.

A transform is a function ``transform(df, group_cols)``. It receives all rows of the windows to evaluate, including
the key and window bound columns, plus the names of those columns. With DataFrame operations, it can distribute
even a single large window across many tasks. Use ``make_window_transform`` to wrap a plain Python function instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventweir.custom.records import Schema, as_struct, map_tuples, make_record_factory
from eventweir.operators.windows import WINDOW_BOUND_COLUMNS, with_window

WindowTransform = Callable[[DataFrame, Sequence[str]], DataFrame]
WindowFunction = Callable[
    [tuple, tuple[datetime, datetime], Iterator[tuple]], Iterable[tuple]
]


def apply_to_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    transform: WindowTransform,
) -> DataFrame:
    """Apply ``transform`` to all keys and tumbling windows of a table."""
    return transform(with_window(df, time, size), [*keys, *WINDOW_BOUND_COLUMNS])


def make_window_transform(
    func: WindowFunction, schema: Schema, order: Sequence[str] = ()
) -> WindowTransform:
    """Build a transform that calls ``func(key, (start, end), rows)`` per window and prepends the grouping columns.

    Rows are sorted by ``order`` and iterated lazily, but each window is processed by a single task.
    """

    def transform(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        value_cols = [name for name in df.columns if name not in group_cols]
        num_group_cols = len(group_cols)

        def process_partition(tuples):
            make_record = make_record_factory(value_cols)
            for group_key, group_rows in groupby(
                tuples, itemgetter(slice(num_group_cols))
            ):
                for result in func(
                    group_key[:-2],
                    group_key[-2:],
                    (make_record(row[num_group_cols:]) for row in group_rows),
                ):
                    yield *group_key, *result

        sorted_df = (
            df.select(*group_cols, *value_cols)
            .repartition(*group_cols)
            .sortWithinPartitions(*group_cols, *order)
        )
        return map_tuples(
            sorted_df,
            process_partition,
            StructType([*(df.schema[name] for name in group_cols), *as_struct(schema)]),
        )

    return transform
