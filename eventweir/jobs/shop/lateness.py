"""Late-event jobs: drop late events, apply late corrections, and measure lateness to tune the watermark delay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.time import (
    MILLISECOND,
    MINUTE,
    SECOND,
    micros_between,
    shift,
    utc_date,
)
from eventweir.operators.lateness import audit_lateness, compare_watermark_delays
from eventweir.operators.sketches import integer_quantiles
from eventweir.operators.transforms import union_feeds
from eventweir.sources.tables import read_table
from eventweir.streaming.lateness import (
    count_on_time,
    count_with_periodic_watermark,
    count_with_corrections,
)
from eventweir.streaming.run import LIVE_WATERMARK_DELAY, Run, resumable

WINDOW_SIZE = 3 * SECOND
CANDIDATE_DELAYS = (0 * SECOND, 500 * MILLISECOND, 2 * SECOND, 10 * SECOND, MINUTE)

_FEEDS = {"cart": "cart_events", "catalog": "catalog_events", "server": "server_events"}


@resumable
def cart_event_time_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = LIVE_WATERMARK_DELAY,
) -> DataFrame:
    """Count cart events per event-time window, dropping events that arrive after their window has closed.

    A window closes on the arrival of an event whose timestamp is at least ``disorder`` past the window end.
    """
    counts = count_on_time(
        run.stream(data_dir, "cart_events"), run, ["seq"], "ts", size, disorder
    )
    return _with_window_end(counts, size)


@resumable
def cart_periodic_watermark_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = LIVE_WATERMARK_DELAY,
    period: timedelta = SECOND,
) -> DataFrame:
    """Count cart events per event-time window, advancing the watermark once per ``period`` of arrival time."""
    events = run.stream(data_dir, "cart_events")
    return _with_window_end(
        count_with_periodic_watermark(
            events, run, "ingest_ts", "ts", size, disorder, period
        ),
        size,
    )


@resumable
def late_window_corrections(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = LIVE_WATERMARK_DELAY,
    allowed_lateness: timedelta = MINUTE,
) -> DataFrame:
    """Update window counts with late cart events within ``allowed_lateness``, and track later events separately."""
    events = run.stream(data_dir, "cart_events")
    counts = count_with_corrections(
        events, run, ["seq"], "ts", size, disorder, allowed_lateness
    )
    return counts.withColumn("events", F.expr("on_time + corrections"))


def cart_lateness_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    size: timedelta = WINDOW_SIZE,
    disorder: timedelta = LIVE_WATERMARK_DELAY,
) -> DataFrame:
    """Report the watermark at each cart event's arrival, and whether the event was behind it or missed its window."""
    events = read_table(spark, data_dir, "cart_events").select("seq", "ts")
    return audit_lateness(events, ["seq"], "ts", size, disorder)


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    size: timedelta = WINDOW_SIZE,
    delays: Sequence[timedelta] = CANDIDATE_DELAYS,
) -> DataFrame:
    """Compare candidate watermark delays by the number of cart events dropped and windows affected."""
    return compare_watermark_delays(
        read_table(spark, data_dir, "cart_events"), ["seq"], "ts", size, delays
    )


def approx_arrival_delay_percentiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the delay between event time and arrival time, per feed and arrival date."""
    feeds = {
        name: read_table(spark, data_dir, table).select("ts", "ingest_ts")
        for name, table in _FEEDS.items()
    }
    quantiles = integer_quantiles(
        micros_between("ts", "ingest_ts"), [pct / 100 for pct in percentiles]
    )
    grouped = (
        union_feeds(feeds)
        .dropna(subset="ts")
        .groupBy("feed", utc_date("ingest_ts").alias("arrival_date"))
    )
    daily_stats = grouped.agg(F.count("*").alias("events"), quantiles.alias("delay_us"))
    daily_stats = daily_stats.withColumn("pct", F.lit(list(percentiles)))
    exploded = daily_stats.select(
        "feed", "arrival_date", "events", F.inline(F.arrays_zip("pct", "delay_us"))
    )
    return exploded.select("feed", "arrival_date", "pct", "events", "delay_us")


def _with_window_end(counts: DataFrame, size: timedelta) -> DataFrame:
    return counts.select(
        "window_start", shift("window_start", size).alias("window_end"), "events"
    )
