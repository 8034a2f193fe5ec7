"""Synthetic e-commerce feeds for load tests, derived from a table or stream with an integer ``seq`` column.

Every value is a seeded hash of ``seq``, so the output is independent of partitioning, batching and retries.
Ingestion time equals event time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.time import SECOND, epoch_micros, floor_to, micros
from eventweir.schemas import CART_ADD, CART_REMOVE

# Default user IDs for synthetic events.
SHOPPERS = ("Bob", "Alice", "Sam", "Tom", "Diana")
MAX_QUANTITY = 9


def generate_sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate ``seq`` values from ``first`` to ``last``, inclusive."""
    return spark.range(first, last + 1).toDF("seq")


def stream_sequence(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """Return an unbounded, replayable stream of ``seq`` values starting at 1."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=rows_per_batch
    )
    return rate_stream.selectExpr("value + 1 AS seq")


def generate_random_numbers(seq_df: DataFrame, *, seed: int = 0) -> DataFrame:
    """Generate one pseudorandom 64-bit integer ``n`` per row."""
    return seq_df.select("seq", _seeded_hash("n", seed).alias("n"))


def cart_events(
    seq_df: DataFrame,
    start: datetime,
    *,
    removals: bool = False,
    source: str | None = None,
    shoppers: Sequence[str] = SHOPPERS,
    seed: int = 0,
) -> DataFrame:
    """Generate one cart event per row, timestamped ``seq`` seconds after ``start``.

    If ``removals`` is set, about half of the events are removals. ``source`` is used as a SKU prefix.
    """
    event_types = (CART_ADD, CART_REMOVE) if removals else (CART_ADD,)
    events_df = seq_df.select(
        "seq",
        _random_choice(event_types, "event_type", seed),
        _random_choice(shoppers, "user_id", seed),
        F.concat_ws("_", F.lit(source), _random_uuid("sku", seed)).alias("sku"),
        F.pmod(_seeded_hash("quantity", seed), F.lit(MAX_QUANTITY + 1))
        .cast("int")
        .alias("quantity"),
    )
    return _with_timestamps(events_df, start, F.col("seq"))


def generate_cart_bursts(
    seq_df: DataFrame,
    start: datetime,
    burst_size: int,
    *,
    shoppers: Sequence[str] = SHOPPERS,
    seed: int = 0,
) -> DataFrame:
    """Generate bursts of ``burst_size`` add-to-cart events that share a timestamp.

    Bursts begin at ``start`` and are ``burst_size`` seconds apart.
    """
    events_df = cart_events(seq_df, start, shoppers=shoppers, seed=seed)
    return _with_timestamps(events_df, start, floor_to(F.col("seq") - 1, burst_size))


def catalog_events(
    seq_df: DataFrame,
    start: datetime,
    *,
    shoppers: Sequence[str] = SHOPPERS,
    seed: int = 0,
) -> DataFrame:
    """Generate one product view per row, timestamped ``seq`` seconds after ``start``."""
    user_id = _random_choice(shoppers, "viewer", seed).alias("user_id")
    return _with_timestamps(
        seq_df.select(
            "seq", user_id, _random_uuid("product", seed).alias("product_id")
        ),
        start,
        F.col("seq"),
    )


def _seeded_hash(salt: str, seed: int) -> Column:
    return F.xxhash64("seq", F.lit(salt), F.lit(seed))


def _random_choice(options: Sequence[str], col_name: str, seed: int) -> Column:
    index = F.pmod(_seeded_hash(col_name, seed), F.lit(len(options))).cast("int")
    return F.get(F.lit(list(options)), index).alias(col_name)


def _random_uuid(salt: str, seed: int) -> Column:
    digest = F.md5(F.concat_ws("/", "seq", F.lit(salt), F.lit(seed)))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def _with_timestamps(
    events_df: DataFrame, start: datetime, offset_seconds: Column
) -> DataFrame:
    event_time = F.timestamp_micros(
        offset_seconds * micros(SECOND) + epoch_micros(start)
    )
    return events_df.withColumns({"ts": event_time, "ingest_ts": event_time})
