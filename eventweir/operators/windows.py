"""Tumbling and sliding time windows for batch and streaming DataFrames.

Windows are aligned to the Unix epoch, with an inclusive start and an exclusive end. Rows with a null
timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions.time import DAY, interval, shift, window_start

WINDOW_BOUND_COLUMNS = ("window_start", "window_end")

# Spark's watermark starts at 1970 and treats older events as late. Shifting timestamps by this offset avoids that.
_EPOCH_SHIFT = 2000 * 366 * DAY


def with_window(df: DataFrame, time: str, size: timedelta) -> DataFrame:
    """Add tumbling window bounds to each row, dropping rows where ``time`` is null."""
    windowed_df = df.filter(F.isnotnull(time)).withColumn(
        "window_start", window_start(time, size)
    )
    return windowed_df.withColumn("window_end", shift("window_start", size))


def with_watermark(df: DataFrame, time: str, disorder: timedelta | None) -> DataFrame:
    """Set a watermark on ``time`` with a delay of ``disorder``. With ``None``, no row is treated as late."""
    return df if disorder is None else df.withWatermark(time, interval(disorder))


def aggregate_windows(
    df: DataFrame,
    time: str,
    size: timedelta,
    aggregates: Sequence[Column],
    *,
    slide: timedelta | None = None,
    keys: Sequence[str] = (),
    disorder: timedelta | None = None,
) -> DataFrame:
    """Aggregate by key and window. Windows are tumbling unless ``slide`` is given.

    Tasks run a partial aggregation first, and the window is part of the shuffle key, so neither a hot window
    nor empty ``keys`` overloads a task. On a stream, the watermark delay ``disorder`` bounds state retention.
    """
    if slide is not None and slide > size:
        raise ValueError(
            f"the slide, {slide}, must not exceed the size of a window, {size}"
        )
    window = F.window(time, interval(size), interval(slide or size))
    aggregated_df = (
        with_watermark(df, time, disorder).groupBy(*keys, window).agg(*aggregates)
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return aggregated_df.select(*keys, *bounds, *aggregated_df.columns[len(keys) + 1 :])


def aggregate_finalized_windows(
    df: DataFrame,
    time: str,
    size: timedelta,
    aggregates: Sequence[Column],
    *,
    keys: Sequence[str] = (),
    disorder: timedelta,
) -> DataFrame:
    """Aggregate tumbling windows for an append-only stream, emitting each once when the watermark passes its end.

    Supports backlogs starting at any date, including before 1970.
    """
    offset = size * -(-_EPOCH_SHIFT // size)
    shifted_df = df.withColumn("_moved", shift(time, offset))
    aggregated_df = aggregate_windows(
        shifted_df, "_moved", size, aggregates, keys=keys, disorder=disorder
    )
    return aggregated_df.withColumns(
        {bound: shift(bound, -offset) for bound in WINDOW_BOUND_COLUMNS}
    )
