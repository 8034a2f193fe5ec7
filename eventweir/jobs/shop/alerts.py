"""Alerts for high-quantity cart events and abandoned carts."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import HOUR, shift
from eventweir.operators.keys import latest_per_key
from eventweir.operators.versions import with_valid_to, with_effective_version
from eventweir.plans.lineage import materialize
from eventweir.schemas import CART_ADD, CART_REMOVE
from eventweir.sources.tables import read_table
from eventweir.streaming.clock import Instant
from eventweir.streaming.progress import ProgressLog
from eventweir.streaming.replay import replay
from eventweir.streaming.rules import (
    Handler,
    stream_with_named_rules,
    stream_with_rules,
)
from eventweir.streaming.run import Run, reading_once, resumable
from eventweir.streaming.running import RunningTotals
from eventweir.streaming.sessions import stream_sessions

# Format arguments: user, quantity, product and threshold.
WARNING_TEMPLATE = "User %s attempting to purchase %s items of %s when threshold is %s"
ADD_LIMIT = "add-limit"
REMOVE_LIMIT = "remove-limit"


@resumable
def quantity_alerts(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, threshold: int = 2
) -> DataFrame:
    """Emit an alert for each cart addition of more than ``threshold`` units."""
    large_adds = run.stream(data_dir, "cart_events").filter(
        _is_add_above_threshold(threshold)
    )
    message = F.format_string(
        WARNING_TEMPLATE, "user_id", "quantity", "sku", F.lit(threshold)
    ).alias("message")
    return run.to_files(
        large_adds.select("seq", "user_id", "sku", "quantity", message), "alerts"
    )


@resumable
def changing_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    initial_threshold: int = 0,
) -> DataFrame:
    """Alert on additions above the threshold in effect at their ingestion time, as set by a control stream.

    Alerts after the latest control message are provisional. A message with a null threshold finalizes them
    without changing the threshold.
    """

    def build_alerts(adds: DataFrame) -> DataFrame:
        above_threshold = adds.fillna({"threshold": initial_threshold}).filter(
            "quantity > threshold"
        )
        return above_threshold.select("seq", "user_id", "sku", "quantity", "threshold")

    adds = (
        run.stream(data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .drop("event_type", "ts")
    )
    return stream_with_rules(
        adds, run.stream(data_dir, "thresholds"), run, "ingest_ts", build_alerts
    )


def set_or_delete_limit(rules: dict[str, int], change: tuple) -> None:
    """Set the add limit (even ``seq``) or the remove limit (odd ``seq``). A null threshold deletes the limit."""
    rule_name = REMOVE_LIMIT if change.seq % 2 else ADD_LIMIT
    if change.threshold is None:
        rules.pop(rule_name, None)
    else:
        rules[rule_name] = change.threshold


def over_limit(events: DataFrame) -> DataFrame:
    """Return additions and removals whose quantity exceeds their rule's limit. A missing limit defaults to 0."""
    rule_name = F.when(is_event_type(CART_ADD), ADD_LIMIT).when(
        is_event_type(CART_REMOVE), REMOVE_LIMIT
    )
    limit = F.coalesce(F.try_element_at("rules", rule_name), F.lit(0)).alias(
        "threshold"
    )
    with_limits = events.select(
        "seq", "user_id", "sku", "quantity", rule_name.alias("rule_name"), limit
    )
    return with_limits.filter("rule_name IS NOT NULL AND quantity > threshold")


@resumable
def named_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    on_change: Callable[[dict[str, int], tuple], None] = set_or_delete_limit,
    on_events: Handler = over_limit,
) -> DataFrame:
    """Check cart events against named limits that the ``on_change`` handler sets and deletes individually."""
    events = run.stream(data_dir, "cart_events")
    changes = run.stream(data_dir, "thresholds")
    return stream_with_named_rules(
        events, changes, run, "ingest_ts", "int", on_change, on_events
    )


def threshold_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each threshold version's validity period and its counts of additions, alerts and alerted users."""
    changes = read_table(spark, data_dir, "thresholds").dropna(subset="threshold")
    versions = materialize(latest_per_key(changes, ["valid_from"], ["seq"]).drop("seq"))
    adds = read_table(spark, data_dir, "cart_events").filter(is_event_type(CART_ADD))
    adds = adds.select("seq", "user_id", "quantity", "ingest_ts")
    version_metrics = (
        with_effective_version(adds, "ingest_ts", versions)
        .groupBy("valid_from")
        .agg(
            F.count("*").alias("adds"),
            F.expr("count_if(quantity > threshold) AS alerts"),
            F.expr(
                "count(DISTINCT IF(quantity > threshold, user_id, NULL)) AS alerted_users"
            ),
        )
    )
    validity_periods = with_valid_to(versions).select(
        "valid_from", "valid_to", "threshold"
    )
    return validity_periods.join(version_metrics, "valid_from", "left").fillna(0)


@resumable
def high_quantity_counts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    threshold: int = 5,
    log_progress: bool = False,
) -> DataFrame:
    """Emit a per-user running count of additions above ``threshold`` units, one row per such addition.

    If ``log_progress`` is set, checkpoints are logged to the ``progress`` output directory.
    """
    sink = run.table("counts")
    running_totals = RunningTotals(run, ["user_id"], ["seq"], {"high_adds": M.count()})

    @reading_once
    def append_counts(batch: DataFrame, batch_id: int) -> None:
        sink.append(
            running_totals(batch.filter("is_high").drop("is_high"), batch_id), batch_id
        )

    events = run.stream(data_dir, "cart_events").select(
        "seq", "user_id", _is_add_above_threshold(threshold).alias("is_high")
    )
    if log_progress:
        run.each_batch(events, ProgressLog(run, position="seq").watch(append_counts))
    else:
        run.each_batch(events.filter("is_high"), append_counts)
    return sink.read()


def high_quantity_counts_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Replay the stored feed through ``high_quantity_counts``, restarting midway and preserving the counts."""
    return replay(
        spark,
        data_dir,
        "cart_events",
        high_quantity_counts,
        by="seq",
        deliveries=deliveries,
    )


@resumable
def checkpoint_progress_log(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run ``high_quantity_counts`` on any new input and return its started, completed and aborted checkpoints.

    Each entry includes a timestamp and the ``seq`` range that the checkpoint covers.
    """
    high_quantity_counts(spark, data_dir, run, log_progress=True)
    return ProgressLog(run, position="seq").read()


def checkpoint_progress_log_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 2
) -> DataFrame:
    """Return the checkpoint log of ``high_quantity_counts`` after replaying the stored feed with a restart."""
    return replay(
        spark,
        data_dir,
        "cart_events",
        checkpoint_progress_log,
        by="seq",
        deliveries=deliveries,
    )


@resumable
def abandoned_cart_alerts(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    idle: timedelta = HOUR,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Emit an alert when a user's cart is inactive for longer than ``idle`` after an addition.

    An abandoned cart is a session of cart events that ends in an addition. The alert is written as soon as the
    watermark closes the session. At end of input, open sessions are evaluated against the latest event time
    across all users.
    """

    def build_alerts(expired_sessions: DataFrame) -> DataFrame:
        abandoned = expired_sessions.filter("user_id IS NOT NULL AND last.is_add")
        return abandoned.select(
            "last.seq", "user_id", "last.sku", shift("last_ts", idle).alias("alert_ts")
        )

    # Events with a null user never trigger an alert, but they still advance event time.
    is_add = is_event_type(CART_ADD).alias("is_add")
    events = run.stream(data_dir, "cart_events").select(
        "user_id", "ts", "seq", "sku", is_add
    )
    measures = {"last": M.maximum(F.struct("ts", "seq", "is_add", "sku"))}
    watermark_delay = run.tolerance(disorder)
    sessions = stream_sessions(
        events,
        run,
        ["user_id"],
        "ts",
        idle,
        measures,
        disorder=watermark_delay,
        on_close=build_alerts,
    )
    max_event_time = Instant.latest(sessions.open, "last_ts")
    return sessions.closed.unionByName(
        build_alerts(
            sessions.open.filter(max_event_time.has_passed(shift("last_ts", idle)))
        )
    )


def _is_add_above_threshold(threshold: int) -> Column:
    return is_event_type(CART_ADD) & (F.col("quantity") > threshold)
