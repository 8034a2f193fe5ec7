"""Time-based joins between two feeds.

Both sides must use the same names for ``keys``; all other column names must differ. Null keys and timestamps
never match. Every join key includes a time bucket, which distributes a hot key across tasks and avoids
comparing rows that are far apart in time. For batch DataFrames, keys that are skewed within a single bucket
are also salted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.hashing import row_hash
from eventweir.functions.time import (
    floor_to,
    interval,
    micros,
    micros_between,
    shift,
    window_start,
)
from eventweir.operators.running import with_running_aggregates
from eventweir.operators.windows import with_watermark
from eventweir.plans.salting import SaltingPlan, lookup_join


@dataclass(frozen=True)
class Interval:
    """The allowed range of the right row's timestamp minus the left row's timestamp."""

    lower: timedelta
    upper: timedelta
    include_lower: bool = True
    include_upper: bool = True

    def __post_init__(self) -> None:
        if self.lower > self.upper:
            raise ValueError(
                "the lower bound of an interval must not exceed its upper bound"
            )

    def contains(self, left: Column, right: Column) -> Column:
        """Return the time range condition in a form that lets Spark evict streaming join state."""
        earliest = left + F.lit(self.lower)
        latest = left + F.lit(self.upper)
        after_start = right >= earliest if self.include_lower else right > earliest
        return after_start & (right <= latest if self.include_upper else right < latest)


def window_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    size: timedelta,
    *,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Join rows on ``keys`` and tumbling window, replacing the ``time`` column with the window bounds.

    For streams, ``disorder`` is the watermark delay, which lets Spark evict state for closed windows.
    """

    def assign_window(df: DataFrame) -> DataFrame:
        return (
            with_watermark(df, time, disorder)
            .withColumn("_window", F.window(time, interval(size)))
            .drop(time)
        )

    joined_df = _salted_join(
        assign_window(left), assign_window(right), [*keys, "_window"]
    )
    bounds = {
        "window_start": F.col("_window.start"),
        "window_end": F.col("_window.end"),
    }
    return joined_df.withColumns(bounds).drop("_window")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within: Interval,
    *,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Join rows on ``keys`` where ``right_time`` minus ``left_time`` falls in the interval ``within``.

    For streams, ``disorder`` is the watermark delay, which lets Spark evict rows that can no longer match.
    """
    bucket_us = max(2 * micros(within.upper - within.lower), 1)
    left_time_us = F.unix_micros(left_time)
    buckets = F.array(
        *(
            floor_to(left_time_us + micros(bound), bucket_us)
            for bound in (within.lower, within.upper)
        )
    )
    left = with_watermark(left, left_time, disorder).withColumn(
        "_slot", F.explode(F.array_distinct(buckets))
    )
    right = with_watermark(right, right_time, disorder).withColumn(
        "_slot", floor_to(F.unix_micros(right_time), bucket_us)
    )
    candidates_df = _salted_join(left, right, [*keys, "_slot"])
    return candidates_df.filter(
        within.contains(F.col(left_time), F.col(right_time))
    ).drop("_slot")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    tolerance: timedelta | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row at or before its timestamp, with nulls if there is no match.

    Timestamp ties are broken by taking the right row with the greatest remaining columns. ``tolerance`` limits
    the age of a match, and ``strict`` excludes equal timestamps. To avoid generating candidate pairs, both sides
    are unioned and the latest right row is forward-filled in time order.
    """
    right_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    right_events_df = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.unix_micros(right_time).alias("_at"),
        F.lit(int(strict)).alias("_turn"),
        F.struct(*right_cols).alias("_offer"),
        F.xxhash64(*right_cols).alias("_tie"),
    )
    left_events_df = left.select(
        "*",
        F.coalesce(F.unix_micros(left_time), F.lit(-(2**63))).alias("_at"),
        F.lit(int(not strict)).alias("_turn"),
        row_hash(left).alias("_tie"),
    )
    # The hash tiebreaker is only needed so that a large group of rows with the same timestamp can also be split.
    timeline_df = left_events_df.unionByName(right_events_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        timeline_df, keys, ["_at", "_turn", "_tie"], {"_match": M.maximum("_offer")}
    )
    matched_df = filled_df.filter(F.isnull("_offer"))
    if tolerance is not None:
        within_tolerance = micros_between(f"_match.{right_time}", left_time) <= micros(
            tolerance
        )
        matched_df = matched_df.withColumn(
            "_match", F.when(within_tolerance, F.col("_match"))
        )
    return matched_df.select(*left.columns, "_match.*")


def build_follow_up_buckets(
    follow_ups_df: DataFrame, keys: Sequence[str], time: str, duration: timedelta
) -> DataFrame:
    """Aggregate follow-up events by key and time bucket of length ``duration`` for ``flag_follow_ups``.

    Each output row holds the last timestamp in its bucket and the first timestamp in the next bucket.
    """
    bucket_start = window_start(time, duration)
    event_time = F.col(time)
    null_ts = F.lit(None).cast("timestamp")
    current_bucket = F.struct(
        bucket_start.alias("slot"),
        event_time.alias("last_inside"),
        null_ts.alias("first_after"),
    )
    previous_bucket = F.struct(
        shift(bucket_start, -duration).alias("slot"),
        null_ts.alias("last_inside"),
        event_time.alias("first_after"),
    )
    bucketed_df = follow_ups_df.dropna(subset=[*keys, time]).select(
        *keys, F.inline(F.array(current_bucket, previous_bucket))
    )
    return bucketed_df.groupBy(*keys, "slot").agg(
        F.max("last_inside").alias("last_inside"),
        F.min("first_after").alias("first_after"),
    )


def flag_follow_ups(
    df: DataFrame,
    buckets_df: DataFrame,
    keys: Sequence[str],
    time: str,
    duration: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, true if the key has a follow-up event from ``time`` to ``time + duration``, inclusive.

    ``buckets_df`` comes from ``build_follow_up_buckets``. Each row joins to at most one bucket, regardless of
    the number of follow-up events.
    """
    joined_df = lookup_join(
        df.withColumn("slot", window_start(time, duration)),
        buckets_df,
        [*keys, "slot"],
        "left",
    )
    has_follow_up = (F.col("last_inside") >= F.col(time)) | (
        F.col("first_after") <= shift(time, duration)
    )
    return joined_df.select(
        *df.columns, F.coalesce(has_follow_up, F.lit(False)).alias(output_col)
    )


def _salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if left.isStreaming or right.isStreaming:
        return left.join(right, list(keys))
    left = left.dropna(subset=keys)
    right = right.dropna(subset=keys)
    return SaltingPlan.plan(keys, left, right).join(left, right)
