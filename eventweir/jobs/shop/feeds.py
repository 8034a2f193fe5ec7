"""Jobs that union, route, validate, deduplicate, archive, reconcile and partition the cart feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.events import is_event_type
from eventweir.functions.hashing import string_hash
from eventweir.functions.time import DAY, EPOCH, micros, micros_between, utc_date
from eventweir.operators.partitioning import (
    skew_to_last_partition,
    partition_by_expression,
    partition_spreading_nulls,
    rebalance,
)
from eventweir.operators.sketches import heavy_hitters
from eventweir.operators.transforms import (
    connect_feeds,
    first_match,
    union_feeds,
    require_same_schema,
)
from eventweir.plans.lineage import materialize
from eventweir.plans.salting import SaltingPlan
from eventweir.schemas import CART_ADD, CART_REMOVE
from eventweir.sinks.archive import DailyArchive
from eventweir.sinks.fanout import write_outputs, write_routes
from eventweir.sources.tables import read_table, read_stored_types
from eventweir.streaming.dedup import deduplicate_stream
from eventweir.streaming.run import LIVE_WATERMARK_DELAY, Run, resumable

EVENT_COLUMNS = ("seq", "event_type", "user_id", "sku", "quantity", "ts")
FILE_SKU_PREFIX = "files_"
SHARED_ACCOUNT = "guest_checkout"


@resumable
def cart_feed_union(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Union the live and file-based cart feeds into one stream without deduplicating.

    Feeds whose stored schemas differ are rejected, although either may omit the ingestion time column.
    """
    feed_tables = {"live": "cart_events", "files": "cart_file_events"}
    stored_schemas = {
        name: read_stored_types(spark, data_dir, table)
        for name, table in feed_tables.items()
    }
    require_same_schema(
        {name: schema for name, schema in stored_schemas.items() if schema}
    )
    feeds = {name: run.stream(data_dir, table) for name, table in feed_tables.items()}
    return run.to_files(union_feeds(feeds).select("feed", *EVENT_COLUMNS), "events")


@resumable
def watched_user_side_output(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    user: str = SHARED_ACCOUNT,
) -> DataFrame:
    """Route cart events from ``user`` to the ``side`` output and all other events to ``main``."""
    events = run.stream(data_dir, "cart_events").select(*EVENT_COLUMNS)
    outputs = write_routes(events, run, first_match({"side": F.col("user_id") == user}))
    return outputs.select("route", *EVENT_COLUMNS)


def cart_outputs(events: DataFrame) -> dict[str, DataFrame]:
    """Split cart events into named outputs, which may overlap.

    Known event types and shared-account events keep all columns; large additions and delayed events keep a subset.
    """
    delays = events.select(
        "seq", "user_id", micros_between("ts", "ingest_ts").alias("delay_us")
    )
    return {
        "main": events.filter(is_event_type(CART_ADD, CART_REMOVE)),
        "watched": events.filter(F.col("user_id") == SHARED_ACCOUNT),
        "large": events.filter(is_event_type(CART_ADD))
        .filter("quantity > 2")
        .select("seq", "user_id", "quantity"),
        "delayed": delays.filter(F.col("delay_us") > micros(LIVE_WATERMARK_DELAY)),
    }


@resumable
def cart_multi_outputs(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    split: Callable[[DataFrame], Mapping[str, DataFrame]] = cart_outputs,
) -> DataFrame:
    """Fan out each cart event to zero or more tables, as determined by the ``split`` function."""
    outputs = write_outputs(run.stream(data_dir, "cart_events"), run, split)
    return connect_feeds(outputs, tag="output_name").drop(
        "event_type", "sku", "ts", "ingest_ts"
    )


def first_validation_error() -> Column:
    """Return the name of the first validation check that a cart event fails, or ``main`` if it is valid."""
    error_conditions = {
        "unknown_type": ~is_event_type(CART_ADD, CART_REMOVE),
        "no_user": F.expr("user_id IS NULL OR user_id = ''"),
        "no_sku": F.expr("sku IS NULL OR sku = ''"),
        "no_time": F.expr("ts IS NULL"),
        "bad_quantity": F.expr("quantity IS NULL OR quantity < 0"),
    }
    return first_match(error_conditions)


@resumable
def cart_validation_routes(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    rule: str | Callable[[tuple], str] | None = None,
) -> DataFrame:
    """Route valid cart events to ``main`` and invalid ones, with all columns, to the output for their first error.

    To override the routing, pass ``rule`` as a SQL expression or row function that returns the output name.
    """
    route = F.expr(rule) if isinstance(rule, str) else rule or first_validation_error()
    return write_routes(run.stream(data_dir, "cart_events"), run, route).select(
        "seq", "route"
    )


@resumable
def cart_resend_removal(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Deduplicate cart events, keeping the first to arrive. Events with a null ``ts`` never count as duplicates."""
    events = run.stream(data_dir, "cart_events").withColumn(
        "untimed_seq", F.expr("IF(ts IS NULL, seq, NULL)")
    )
    deduplicated = deduplicate_stream(
        events,
        ["event_type", "user_id", "sku", "quantity", "ts", "untimed_seq"],
        arrival="seq",
    )
    sink = run.table("events")
    run.each_update(deduplicated.select(*EVENT_COLUMNS), sink.append)
    return sink.read()


@resumable
def cart_daily_archive(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    first: date | None = None,
    last: date | None = None,
    loads: int = 2,
) -> DataFrame:
    """Load cart events into an archive partitioned by event date and return a summary per date.

    Events ingested from ``first`` to ``last`` (all by default) are loaded in ``loads`` consecutive date ranges.
    Late events are written to their event date's partition, and reloading a range is idempotent.
    """
    events = read_table(spark, data_dir, "cart_events")
    archive = DailyArchive(f"{run.output}/archive", events.schema)
    if not run.read_only:
        for start, end in _split_date_range(
            *_resolve_arrival_date_range(events, first, last), loads
        ):
            archive.load(events, start, end)

    by_event_date = archive.read(spark).groupBy("event_date")
    return by_event_date.agg(
        F.count("*").alias("events"),
        F.expr("count_if(arrival_date > event_date) AS late_events"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def strip_file_prefix(sku: str) -> Column:
    """Strip the file feed's prefix from a SKU column so that it matches the live feed."""
    return F.regexp_replace(sku, rf"\A{FILE_SKU_PREFIX}", "")


def cart_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile file events against the live feed as ``matched``, ``quantity_differs`` or ``file_only``.

    The live feed is semi-joined to the file events and then reduced to the first row per event, so duplicates
    cannot cause join fan-out.
    """
    join_keys = ["event_type", "user_id", "sku", "ts"]
    # Wrap the quantity in a struct for null-safe equality.
    columns = ["seq", *join_keys, F.struct("quantity").alias("amount")]
    live_events = read_table(spark, data_dir, "cart_events").select(*columns)
    file_events = read_table(spark, data_dir, "cart_file_events").select(*columns)
    file_events = file_events.withColumn("sku", strip_file_prefix("sku"))

    salting = SaltingPlan.plan(join_keys, live_events.union(file_events))
    candidates = salting.join(
        live_events, file_events.select(*join_keys).distinct(), "left_semi"
    )
    exact_matches = materialize(
        candidates.groupBy(*join_keys, "amount").agg(F.min("seq").alias("exact_seq"))
    )
    key_matches = exact_matches.groupBy(*join_keys).agg(
        F.min("exact_seq").alias("loose_seq")
    )
    joined = salting.join(
        salting.join(file_events.distinct(), exact_matches, "left", also_on=["amount"]),
        key_matches,
        "left",
    )

    status_conditions = {
        "matched": F.isnotnull("exact_seq"),
        "quantity_differs": F.isnotnull("loose_seq"),
    }
    return joined.select(
        F.col("seq").alias("file_seq"),
        first_match(status_conditions, "file_only").alias("status"),
        F.coalesce("exact_seq", "loose_seq").alias("live_seq"),
    )


def cart_partition_by_user(
    spark: SparkSession, data_dir: str, *, partitions: int = 12, rule: str | None = None
) -> DataFrame:
    """Repartition cart events by user and return each event with its partition ID.

    ``rule`` is an integer SQL expression, taken modulo ``partitions``. It defaults to the JVM hash of ``user_id``.
    """
    events = read_table(spark, data_dir, "cart_events").select("seq", "user_id")
    partitioned = partition_by_expression(
        events, partitions, string_hash("user_id") if rule is None else F.expr(rule)
    )
    return partitioned.withColumn("partition_no", F.spark_partition_id())


@resumable
def cart_stream_skew_spread(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    partitions: int = 12,
    rule: str | None = None,
    hot_users: Sequence[str] = (SHARED_ACCOUNT,),
) -> DataFrame:
    """Repartition the cart stream by ``rule``, spreading hot and null users across all partitions to avoid skew.

    See ``cart_partition_by_user`` for ``rule``. ``home_no`` is the target partition, or null for a spread event.
    ``partition_no`` is the event's actual partition at write time.
    """
    partition_expr = string_hash("user_id") if rule is None else F.expr(rule)
    has_fixed_partition = F.isnotnull("user_id") & ~F.col("user_id").isin(
        list(hot_users)
    )
    target_partition = (
        F.when(has_fixed_partition, F.pmod(partition_expr, F.lit(partitions)))
        .cast("int")
        .alias("home_no")
    )
    events = run.stream(data_dir, "cart_events").select(
        "seq", "user_id", target_partition
    )
    partitioned = partition_spreading_nulls(
        events, partitions, F.col("home_no"), unique="seq"
    )
    return run.to_files(
        partitioned.withColumn("partition_no", F.spark_partition_id()), "events"
    )


def cart_rebalance(
    spark: SparkSession, data_dir: str, *, partitions: int = 12
) -> DataFrame:
    """Skew all cart events into the last partition, rebalance them, and return the partition IDs before and after."""
    events = read_table(spark, data_dir, "cart_events").select("seq", "user_id")
    # A single task fetches all shuffle data, which compresses better when sorted by user.
    events = events.sortWithinPartitions("user_id", "seq")
    skewed = skew_to_last_partition(events, partitions).withColumn(
        "funnel_no", F.spark_partition_id()
    )
    return rebalance(skewed, partitions).withColumn(
        "partition_no", F.spark_partition_id()
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the users and SKUs that account for at least ``share`` of cart events, using bounded memory."""
    keys = read_table(spark, data_dir, "cart_events").unpivot(
        [], ["user_id", "sku"], "key_name", "key_value"
    )
    return heavy_hitters(keys, "key_name", "key_value", share)


def _resolve_arrival_date_range(
    events: DataFrame, first: date | None, last: date | None
) -> tuple[date, date]:
    """Fill in missing bounds from the feed's ingestion date range. For an empty feed, the fallback is arbitrary."""
    if first is None or last is None:
        earliest, latest = events.select(
            utc_date(F.min("ingest_ts")), utc_date(F.max("ingest_ts"))
        ).first()
        known_dates = [day for day in (earliest, latest, first, last) if day] or [
            EPOCH.date()
        ]
        first, last = first or min(known_dates), last or max(known_dates)
    return first, last


def _split_date_range(first: date, last: date, count: int) -> list[tuple[date, date]]:
    """Split ``first`` to ``last``, inclusive, into at most ``count`` consecutive ranges of roughly equal length."""
    if last < first:
        raise ValueError(f"the last date, {last}, is before the first, {first}")
    num_days = (last - first).days + 1
    offsets = sorted({num_days * i // count for i in range(count + 1)})
    return [
        (first + start * DAY, first + (end - 1) * DAY)
        for start, end in pairwise(offsets)
    ]
