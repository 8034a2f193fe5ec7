"""Count triggers, which fire on every n-th row of a group rather than at a point in time.

``keys`` defines the group: the bounds of a time window, any other key, or none for a global window.
Rows remaining after a group's last firing produce no output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.operators.running import with_running_aggregates


def batch_number(row_number: Column, size: int) -> Column:
    """Return the 1-based batch number for a 1-based ``row_number``, with ``size`` rows per batch."""
    if size < 1:
        raise ValueError(f"the number of rows must be positive, got {size}")
    return F.call_function("div", row_number + (size - 1), F.lit(size))


def filter_firing_rows(counts_df: DataFrame, batch_size: int) -> DataFrame:
    """Keep rows whose running count ``events`` is a multiple of ``batch_size``, and number them in ``firing``."""
    event_count = F.col("events")
    return counts_df.withColumn("firing", batch_number(event_count, batch_size)).filter(
        event_count % batch_size == 0
    )


def count_trigger(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_size: int,
    measures: M.Measures,
) -> DataFrame:
    """Return the rows that fire the trigger, with ``firing`` and the group's cumulative ``events`` and measures."""
    return filter_firing_rows(
        with_running_aggregates(df, keys, order_by, {"events": M.count(), **measures}),
        batch_size,
    )


def purging_count_trigger(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_size: int,
    measures: M.Measures,
) -> DataFrame:
    """Return one row per ``firing``, with ``events`` and measures covering only the rows since the previous firing."""
    return aggregate_count_windows(df, keys, order_by, batch_size, measures).filter(
        F.col("events") == batch_size
    )


def aggregate_count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    batch_size: int,
    measures: M.Measures,
    *,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each key's rows in tumbling windows of ``batch_size`` rows. The last window may be incomplete.

    ``carried`` holds each key's last window from a previous call. Numbering resumes from that window, and if it
    was incomplete it is filled first and emitted again.
    """
    measures = {"events": M.count(), **measures}
    prior_counts_df = None
    if carried is not None:
        prior_counts_df = carried.withColumn(
            "_ordinal", (F.col("firing") - 1) * batch_size + F.col("events")
        )
    numbered_df = with_running_aggregates(
        df, keys, order_by, {"_ordinal": M.count()}, carried=prior_counts_df
    )
    partial_df = numbered_df.select(
        *keys,
        batch_number(F.col("_ordinal"), batch_size).alias("firing"),
        *M.input_exprs(measures),
    )
    if carried is not None:
        partial_df = partial_df.unionByName(
            carried.filter(F.col("events") < batch_size)
        )
    return partial_df.groupBy(*keys, "firing").agg(*M.merge_exprs(measures))
