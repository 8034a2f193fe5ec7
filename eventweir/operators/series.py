"""Operators for regular time series (at most one row per step) and for detecting gaps in sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import floor_to, micros
from eventweir.operators.running import with_running_aggregates
from eventweir.plans.lineage import materialize

_SPANS_PER_SLICE = 24


def fill_gaps(
    df: DataFrame, time: str, step: timedelta, period: timedelta
) -> DataFrame:
    """Add the missing time steps to every non-empty ``period``, filling numeric nulls with 0."""
    periods_df = df.select(
        floor_to(F.unix_micros(time), micros(period)).alias("_start")
    ).distinct()
    steps_df = periods_df.selectExpr(
        f"explode(sequence(_start, _start + {micros(period) - 1}, {micros(step)}L)) AS _step"
    )
    return (
        steps_df.select(F.timestamp_micros("_step").alias(time))
        .join(df, time, "left")
        .fillna(0)
    )


def with_trailing_total(
    df: DataFrame, time: str, value_col: str, duration: timedelta, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over rows at most ``duration`` earlier, excluding the current row.

    The series is partitioned into time slices. Rows near the end of a slice are replicated into the next one
    to cover its lookback window.
    """
    duration_us = micros(duration)
    slice_us = duration_us * _SPANS_PER_SLICE
    time_us = F.unix_micros(time)
    slice_start = floor_to(time_us, slice_us)
    target_slices = F.array_distinct(
        F.array(slice_start, floor_to(time_us + duration_us, slice_us))
    )
    replicated_df = df.withColumn("_slice", F.explode(target_slices))
    window_spec = (
        Window.partitionBy("_slice").orderBy(time_us).rangeBetween(-duration_us, -1)
    )
    totals_df = replicated_df.withColumn(
        output_col, F.coalesce(F.sum(value_col).over(window_spec), F.lit(0))
    )
    return totals_df.filter(F.col("_slice") == slice_start).drop("_slice")


def audit_sequence(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Report gaps and duplicates in ``seq_col`` per key, between its ``first`` and ``last`` values.

    The other columns hold the counts of ``distinct`` values, duplicate rows (``repeats``), runs of missing values
    (``gaps``) and ``missing`` values, and the length of the ``longest_gap``.
    """
    counts_df = materialize(
        df.groupBy(*keys, seq_col).agg(F.count("*").alias("_copies"))
    )
    lagged_df = with_running_aggregates(
        counts_df, keys, [seq_col], {"_before": M.maximum(seq_col)}, exclusive=True
    )
    gaps_df = lagged_df.withColumn(
        "_hole", F.coalesce(F.col(seq_col) - F.col("_before") - 1, F.lit(0))
    )
    return gaps_df.groupBy(*keys).agg(
        F.min(seq_col).alias("first"),
        F.max(seq_col).alias("last"),
        F.count("*").alias("distinct"),
        F.expr("sum(_copies - 1) AS repeats"),
        F.expr("count_if(_hole > 0) AS gaps"),
        F.sum("_hole").alias("missing"),
        F.max("_hole").alias("longest_gap"),
    )
