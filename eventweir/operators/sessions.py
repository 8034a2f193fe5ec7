"""Session windows computed in parallel, even for hot keys and unkeyed data.

Rows at most ``gap`` apart belong to the same session. Each session has its keys, ``first_ts``, ``last_ts`` and
measures. Sessions are built in three steps, none of which shuffles all of a key's rows to one task:

1. Pre-aggregate by cell, a time bucket of length ``gap`` whose rows always belong to the same session.
2. Merge cells within time slices of ``CELLS_PER_SLICE`` cells.
3. Merge across slices only the sessions near a slice boundary, at most two per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import floor_to, micros

CELLS_PER_SLICE = 4096


def sessionize(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: timedelta,
    measures: M.Measures,
    *,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Group ``rows`` into sessions, extending and merging any ``carried`` sessions from a previous call."""
    gap_us = micros(gap)
    slice_us = gap_us * CELLS_PER_SLICE
    first_us = F.col("_first")
    last_us = F.col("_last")

    time_us = F.unix_micros(time)
    spans_df = rows.filter(F.isnotnull(time)).select(
        *keys, time_us.alias("_first"), time_us.alias("_last"), *M.input_exprs(measures)
    )
    if carried is not None:
        spans_df = spans_df.unionByName(
            _split_at_slice_boundaries(carried, keys, slice_us, measures)
        )
    cells_df = spans_df.groupBy(*keys, floor_to(first_us, gap_us).alias("_cell")).agg(
        *_session_merge_aggregates(measures)
    )

    slice_start = floor_to(first_us, slice_us)
    slice_sessions_df = _merge_adjacent_spans(
        cells_df, keys, slice_start, gap_us, measures
    )
    is_interior = (first_us - gap_us >= slice_start) & (
        last_us + gap_us < slice_start + slice_us
    )
    sessions_df = _merge_adjacent_spans(
        slice_sessions_df, keys, F.when(is_interior, slice_start), gap_us, measures
    )
    return sessions_df.select(
        *keys,
        F.timestamp_micros(first_us).alias("first_ts"),
        F.timestamp_micros(last_us).alias("last_ts"),
        *measures,
    )


def _session_merge_aggregates(measures: M.Measures) -> list[Column]:
    return [
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        *M.merge_exprs(measures),
    ]


def _merge_adjacent_spans(
    spans_df: DataFrame,
    keys: Sequence[str],
    group: Column,
    gap_us: int,
    measures: M.Measures,
) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_us`` apart within each key and ``group``."""
    window_spec = Window.partitionBy(*keys, "_group").orderBy("_first")
    session_expiry = (
        F.max("_last").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
        + gap_us
    )
    flagged_df = spans_df.withColumn("_group", group).withColumn(
        "_opens", F.col("_first") > session_expiry
    )
    numbered_df = flagged_df.withColumn(
        "_session", F.count_if("_opens").over(window_spec)
    )
    return numbered_df.groupBy(*keys, "_group", "_session").agg(
        *_session_merge_aggregates(measures)
    )


def _split_at_slice_boundaries(
    carried: DataFrame, keys: Sequence[str], slice_us: int, measures: M.Measures
) -> DataFrame:
    """Split each session into one span per slice it overlaps. Only the first span keeps the measures."""
    first_us = F.unix_micros("first_ts")
    last_us = F.unix_micros("last_ts")
    slice_start = F.col("_slice")
    slice_starts = F.sequence(
        floor_to(first_us, slice_us), last_us, F.lit(slice_us).cast("long")
    )
    return carried.withColumn("_slice", F.explode(slice_starts)).select(
        *keys,
        F.greatest(first_us, slice_start).alias("_first"),
        F.least(last_us, slice_start + (slice_us - 1)).alias("_last"),
        *(
            F.when(slice_start <= first_us, F.col(name)).alias(name)
            for name in measures
        ),
    )
