"""Late event detection with per-row watermarks.

Spark's built-in watermark advances between micro-batches, so the rows it drops depend on batch boundaries.
These operators compare each row with ``progress``, the maximum event time of all earlier arrivals, so a live
run and any replay produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import (
    MILLISECOND,
    micros,
    micros_between,
    shift,
    window_start,
)
from eventweir.operators.running import with_running_aggregates


def max_event_time_measure(time: str) -> M.Measures:
    """Return the measure that computes ``progress`` when aggregated over the preceding rows."""
    return {"progress": M.maximum(time)}


def with_max_event_time(
    df: DataFrame, arrival_order: Sequence[str], time: str
) -> DataFrame:
    """Add ``progress``, the maximum ``time`` of the preceding rows in ``arrival_order``."""
    return with_running_aggregates(
        df, [], arrival_order, max_event_time_measure(time), exclusive=True
    )


def lateness_micros(time: str, size: timedelta) -> Column:
    """Return ``progress`` minus the row's window end in microseconds: negative before the end, null if unknown."""
    return micros_between(window_start(time, size), "progress") - micros(size)


def is_window_closed(time: str, size: timedelta, delay: timedelta) -> Column:
    """Return whether a watermark lagging ``progress`` by ``delay`` had closed the row's window. Never null."""
    return F.coalesce(lateness_micros(time, size) >= micros(delay), F.lit(False))


def audit_lateness(
    df: DataFrame,
    arrival_order: Sequence[str],
    time: str,
    size: timedelta,
    delay: timedelta,
) -> DataFrame:
    """Add the ``watermark`` at each row's arrival, and the flags ``behind`` and ``window_closed``.

    The watermark is the last millisecond considered complete.
    """
    watermarked_df = with_max_event_time(df, arrival_order, time).withColumn(
        "watermark", shift("progress", -delay - MILLISECOND)
    )
    is_late = F.coalesce(F.col(time) <= F.col("watermark"), F.lit(False))
    return watermarked_df.withColumns(
        {"behind": is_late, "window_closed": is_window_closed(time, size, delay)}
    ).drop("progress")


def compare_watermark_delays(
    df: DataFrame,
    arrival_order: Sequence[str],
    time: str,
    size: timedelta,
    delays: Sequence[timedelta],
) -> DataFrame:
    """Return ``delay_ms``, the ``kept`` and ``dropped`` row counts, and ``windows_affected`` per watermark delay.

    All delays are evaluated in one pass, since a row is dropped exactly when its lateness is at least the delay.
    """
    if not delays:
        raise ValueError("at least one delay is needed")
    delay_by_col = {
        f"_dropped_{index}": delay for index, delay in enumerate(sorted(set(delays)))
    }
    progress_df = with_max_event_time(
        df.filter(F.isnotnull(time)).select(*arrival_order, time), arrival_order, time
    )
    lateness_df = progress_df.select(
        window_start(time, size).alias("window"),
        lateness_micros(time, size).alias("overdue"),
    )
    window_counts_df = lateness_df.groupBy("window").agg(
        F.count("*").alias("events"),
        *(
            F.expr(f"count_if(overdue >= {micros(delay)}) AS {name}")
            for name, delay in delay_by_col.items()
        ),
    )
    delay_stats = [
        F.struct(
            F.lit(delay // MILLISECOND).alias("delay_ms"),
            F.expr(f"coalesce(sum(events - {name}), 0) AS kept"),
            F.expr(f"coalesce(sum({name}), 0) AS dropped"),
            F.expr(f"count_if({name} > 0) AS windows_affected"),
        )
        for name, delay in delay_by_col.items()
    ]
    return window_counts_df.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
