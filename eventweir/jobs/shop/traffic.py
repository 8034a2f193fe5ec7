"""Cart traffic volume over time, aggregated with time windows and count triggers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.aggregates import Aggregate, ColumnAggregate
from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import HOUR, MINUTE, SECOND, micros_between, window_start
from eventweir.operators.running import with_running_aggregates
from eventweir.operators.series import with_trailing_total
from eventweir.operators.windows import (
    WINDOW_BOUND_COLUMNS,
    aggregate_finalized_windows,
    aggregate_windows,
    with_window,
)
from eventweir.schemas import CART_ADD
from eventweir.sources.tables import read_table
from eventweir.streaming.custom import stream_aggregate, stream_windows
from eventweir.streaming.replay import replay
from eventweir.streaming.run import LIVE_WATERMARK_DELAY, Run, resumable
from eventweir.streaming.state import ExpiryPolicy
from eventweir.streaming.triggers import (
    stream_count_trigger,
    stream_purging_count_trigger,
)


@resumable
def cart_arrival_time_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 3 * SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count cart events in tumbling arrival-time windows."""
    events = run.stream(data_dir, "cart_events")
    count = F.count("*").alias("events")
    counts = aggregate_windows(
        events, "ingest_ts", size, [count], disorder=run.tolerance(disorder)
    )
    return run.keep_current(counts, "windows", ["window_start"])


@resumable
def cart_count_trigger(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 5 * SECOND,
    every: int = 5,
) -> DataFrame:
    """Emit an early cumulative count each time an arrival-time window receives another ``every`` cart events.

    A window is archived from active state within a minute of its end, but later events still continue its count.
    """
    arrivals, expiry = _build_arrival_windows(run, data_dir, size)
    firings = stream_count_trigger(
        arrivals, run, WINDOW_BOUND_COLUMNS, ["seq"], every, {}, expiry=expiry
    )
    return firings.select(*WINDOW_BOUND_COLUMNS, "seq", "events")


@resumable
def cart_purging_trigger(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 5 * SECOND,
    every: int = 5,
) -> DataFrame:
    """Split each arrival-time window into groups of ``every`` cart events, purging the window at each firing.

    A window is archived from active state within a minute of its end, but later events still continue its count.
    """
    arrivals, expiry = _build_arrival_windows(run, data_dir, size)
    measures = {"first_seq": M.minimum("seq"), "last_seq": M.maximum("seq")}
    firings = stream_purging_count_trigger(
        arrivals, run, WINDOW_BOUND_COLUMNS, ["seq"], every, measures, expiry=expiry
    )
    return firings.select(*WINDOW_BOUND_COLUMNS, "firing", *measures, "events")


@resumable
def closed_windows(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 3 * SECOND,
    disorder: timedelta = LIVE_WATERMARK_DELAY,
) -> DataFrame:
    """Append each window's count per event type to files exactly once, when the watermark closes the window.

    Open windows remain in the checkpoint until the next run.
    """
    events = run.stream(data_dir, "cart_events").dropna(subset="ts")
    count = F.count("*").alias("events")
    counts = aggregate_finalized_windows(
        events, "ts", size, [count], keys=["event_type"], disorder=disorder
    )
    return run.to_files(
        counts.select("window_start", "event_type", "events"), "windows"
    )


def closed_windows_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Replay the stored feed through ``closed_windows`` in event-time order, stopping and restarting midway."""
    return replay(
        spark, data_dir, "cart_events", closed_windows, by="ts", deliveries=deliveries
    )


def cart_traffic_spikes(
    spark: SparkSession, data_dir: str, *, factor: int = 5, min_events: int = 10
) -> DataFrame:
    """Return the minutes whose cart event arrivals exceed ``factor`` times the previous hour's per-minute mean."""
    events = read_table(spark, data_dir, "cart_events")
    per_minute = events.groupBy(
        window_start("ingest_ts", MINUTE).alias("minute_start")
    ).agg(F.count("*").alias("events"))
    with_baseline = with_trailing_total(
        per_minute, "minute_start", "events", HOUR, "previous_hour_events"
    )
    count = F.col("events")
    return with_baseline.filter(
        (count >= min_events)
        & (count * (HOUR // MINUTE) > F.col("previous_hour_events") * factor)
    )


class QuantityStats(Aggregate):
    """Count, sum, mean and population variance of ``quantity``. Integer sums keep merges exact."""

    accumulator_schema = "adds bigint, units bigint, squares decimal(38, 0)"
    result_schema = (
        "adds bigint, units bigint, mean_quantity double, variance_quantity double"
    )

    def create(self):
        return 0, 0, 0

    def add(self, accumulator, row):
        count, total, sum_squares = accumulator
        return count + 1, total + row.quantity, sum_squares + row.quantity**2

    def merge(self, left, right):
        return tuple(int(a) + int(b) for a, b in zip(left, right))

    def result(self, accumulator):
        count, total, sum_squares = map(int, accumulator)
        return count, total, total / count, (count * sum_squares - total**2) / count**2


def build_quantity_stats_aggregate() -> ColumnAggregate:
    """Build the equivalent of ``QuantityStats`` from column expressions."""
    sum_squares = M.total(F.expr("CAST(bigint(quantity) * quantity AS decimal(38, 0))"))
    numerator = "double(adds * squares - CAST(units AS decimal(19, 0)) * units)"
    result_exprs = (
        "adds",
        "units",
        "units / adds AS mean_quantity",
        f"{numerator} / adds / adds AS variance_quantity",
    )
    measures = {"adds": M.count(), "units": M.total("quantity"), "squares": sum_squares}
    return ColumnAggregate(measures, [F.expr(expr) for expr in result_exprs])


@resumable
def window_quantity_stats(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    aggregate: Aggregate | ColumnAggregate | None = None,
    *,
    size: timedelta = MINUTE,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Compute cart add quantity statistics per event-time window, optionally with a caller-supplied aggregate."""
    adds = (
        run.stream(data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .select("ts", "quantity")
        .dropna()
    )
    stats = stream_aggregate(
        adds,
        run,
        [],
        "ts",
        size,
        aggregate or build_quantity_stats_aggregate(),
        disorder=run.tolerance(disorder),
    )
    return stats.drop("window_end")


def median_and_longest_pause(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the row count, median quantity and longest gap between consecutive events for each window group."""
    with_prev_ts = with_running_aggregates(
        rows, group, ["ts", "seq"], {"previous_ts": M.maximum("ts")}, exclusive=True
    )
    return with_prev_ts.groupBy(*group).agg(
        F.count("*").alias("events"),
        F.median("quantity").alias("median_quantity"),
        F.max(micros_between("previous_ts", "ts")).alias("longest_pause_us"),
    )


@resumable
def window_median_and_pause(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = HOUR,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Compute the median quantity and longest gap between events per user and window, with a custom window function."""
    events = run.stream(data_dir, "cart_events").select(
        "user_id", "ts", "seq", "quantity"
    )
    watermark_delay = run.tolerance(disorder)
    results = stream_windows(
        events,
        run,
        ["user_id"],
        "ts",
        size,
        median_and_longest_pause,
        disorder=watermark_delay,
    )
    return results.drop("window_end")


def _build_arrival_windows(
    run: Run, data_dir: str, size: timedelta
) -> tuple[DataFrame, ExpiryPolicy]:
    arrivals = with_window(
        run.stream(data_dir, "cart_events").select("seq", "ingest_ts"),
        "ingest_ts",
        size,
    )
    return arrivals, ExpiryPolicy(
        clock="ingest_ts", deadline="window_end", period=MINUTE, archived=True
    )
