"""Registration and server activity counts over tumbling, sliding, session and count-triggered windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import DAY, MINUTE, SECOND, shift, window_start
from eventweir.operators.running import with_running_aggregates
from eventweir.operators.series import fill_gaps
from eventweir.operators.windows import aggregate_windows
from eventweir.plans.lineage import materialize
from eventweir.schemas import PLAYER_REGISTERED
from eventweir.sources.tables import read_table
from eventweir.streaming.run import Run, resumable
from eventweir.streaming.sessions import stream_sessions
from eventweir.streaming.triggers import stream_count_trigger


def registrations_tumbling(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 3 * SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count player registrations in tumbling event-time windows.

    Windows containing only other event types have a count of 0; empty windows are omitted.
    """
    return registrations_sliding(
        spark, data_dir, run, size=size, slide=size, disorder=disorder
    )


@resumable
def registrations_sliding(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 3 * SECOND,
    slide: timedelta = SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count player registrations in sliding event-time windows that start every ``slide``."""
    events = run.stream(data_dir, "server_events")
    registration_count = F.count_if(is_event_type(PLAYER_REGISTERED)).alias(
        "registrations"
    )
    counts = aggregate_windows(
        events,
        "ts",
        size,
        [registration_count],
        slide=slide,
        disorder=run.tolerance(disorder),
    )
    return run.keep_current(counts, "windows", ["window_start"])


@resumable
def event_type_tumbling_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 3 * SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count server events by type, including unknown types, in tumbling event-time windows."""
    events = run.stream(data_dir, "server_events")
    event_count = F.count("*").alias("events")
    counts = aggregate_windows(
        events,
        "ts",
        size,
        [event_count],
        keys=["event_type"],
        disorder=run.tolerance(disorder),
    )
    return run.keep_current(counts, "windows", ["event_type", "window_start"])


@resumable
def busiest_registration_window(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 2 * SECOND,
    slide: timedelta = SECOND,
    places: int = 1,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Find the top ``places`` sliding windows by registration count, breaking ties by earliest start.

    Counts never decrease, so a window in the final top N was also in the top N of the batch that last updated it.
    Only each batch's top N windows therefore need to be stored.
    """

    def select_top_windows(windows: DataFrame) -> DataFrame:
        return windows.orderBy(F.desc("registrations"), "window_start").limit(places)

    registrations = run.stream(data_dir, "server_events").filter(
        is_event_type(PLAYER_REGISTERED)
    )
    registration_count = F.count("*").alias("registrations")
    counts = aggregate_windows(
        registrations,
        "ts",
        size,
        [registration_count],
        slide=slide,
        disorder=run.tolerance(disorder),
    )
    return select_top_windows(
        run.keep_current(
            counts, "leaders", ["window_start"], shortlist=select_top_windows
        )
    )


@resumable
def registrations_sessions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    gap: timedelta = SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Count events and registrations in server-wide session windows of events at most ``gap`` apart."""
    events = run.stream(data_dir, "server_events").select("ts", "event_type")
    measures = _build_activity_measures()
    sessions = stream_sessions(
        events, run, [], "ts", gap, measures, disorder=run.tolerance(disorder)
    ).all()
    bounds = F.col("first_ts").alias("session_start"), shift("last_ts", gap).alias(
        "session_end"
    )
    return sessions.select(*bounds, *measures)


@resumable
def registrations_every_ten_events(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, every: int = 10
) -> DataFrame:
    """Emit the running registration count on every tenth event, in arrival order."""
    events = run.stream(data_dir, "server_events").select("seq", "event_type")
    measures = {"registrations": M.count(is_event_type(PLAYER_REGISTERED))}
    return stream_count_trigger(events, run, [], ["seq"], every, measures).select(
        "firing", "seq", "registrations"
    )


def registrations_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and registrations per minute of each active date, zero-filling gaps and adding a running total."""
    measures = _build_activity_measures()
    events = read_table(spark, data_dir, "server_events").dropna(subset="ts")
    minute_counts = events.groupBy(
        window_start("ts", MINUTE).alias("minute_start")
    ).agg(*M.aggregate_exprs(measures))
    series = materialize(fill_gaps(minute_counts, "minute_start", MINUTE, DAY))
    return with_running_aggregates(
        series, [], ["minute_start"], {"registrations_so_far": M.total("registrations")}
    )


def _build_activity_measures() -> M.Measures:
    return {
        "events": M.count(),
        "registrations": M.count(is_event_type(PLAYER_REGISTERED)),
    }
