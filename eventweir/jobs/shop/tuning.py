"""Reports for tuning the streaming jobs: idle feeds, partition skew and state TTL."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.hashing import string_hash
from eventweir.functions.time import DAY, HOUR, MINUTE, micros, micros_between
from eventweir.operators.running import with_previous
from eventweir.operators.sessions import sessionize
from eventweir.operators.transforms import union_feeds
from eventweir.plans.lineage import materialize
from eventweir.sources.tables import read_table

CANDIDATE_TTLS = (MINUTE, 10 * MINUTE, HOUR, DAY, 7 * DAY)


def shop_feed_silences(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = 10 * MINUTE
) -> DataFrame:
    """List the periods in which the cart feed or the view feed was idle.

    An idle feed stalls the watermark of every job that reads it, which delays output and state eviction.
    """
    feeds = {
        "cart": read_table(spark, data_dir, "cart_events"),
        "view": read_table(spark, data_dir, "catalog_events"),
    }
    arrivals = union_feeds({name: df.select("ingest_ts") for name, df in feeds.items()})
    sessions = materialize(sessionize(arrivals, ["feed"], "ingest_ts", longer_than, {}))
    session_pairs = with_previous(sessions, ["feed"], ["last_ts"]).dropna(
        subset="previous"
    )
    idle_periods = session_pairs.selectExpr(
        "feed", "previous.last_ts AS silent_from", "first_ts AS silent_until"
    )
    return idle_periods.withColumn(
        "duration_us", micros_between("silent_from", "silent_until")
    )


def cart_partition_load(
    spark: SparkSession, data_dir: str, *, partitions: int = 12
) -> DataFrame:
    """Count the cart events and users in each non-empty partition when hash partitioning by user.

    ``heaviest_user_events`` is the load from the hottest key, which no hash function or partition count can spread.
    """
    user_counts = read_table(spark, data_dir, "cart_events").groupBy("user_id").count()
    return user_counts.groupBy(
        F.pmod(string_hash("user_id"), F.lit(partitions)).alias("partition_no")
    ).agg(
        F.sum("count").alias("events"),
        F.count("*").alias("users"),
        F.max("count").alias("heaviest_user_events"),
    )


def state_lifetime_tradeoff(
    spark: SparkSession,
    data_dir: str,
    *,
    lifetimes: Sequence[timedelta] = CANDIDATE_TTLS,
) -> DataFrame:
    """Compare candidate TTLs for per-user state by how often the state would expire before the user returns.

    ``idle_hours`` is the cost of each TTL: the total time state would be retained between a user's consecutive events.
    """
    events = read_table(spark, data_dir, "cart_events").select(
        "user_id", "ingest_ts", "seq"
    )
    event_pairs = with_previous(events, ["user_id"], ["ingest_ts", "seq"])
    gaps = event_pairs.select(
        micros_between("previous.ingest_ts", "ingest_ts").alias("pause")
    )
    ttl_stats = (
        F.struct(
            F.lit(ttl.total_seconds()).alias("lifetime_s"),
            F.expr(f"count_if(pause < {micros(ttl)}) AS found"),
            F.expr(f"count_if(pause >= {micros(ttl)}) AS expired"),
            F.expr(
                f"coalesce(sum(least(pause, {micros(ttl)}) / {micros(HOUR)}), 0) AS idle_hours"
            ),
        )
        for ttl in lifetimes
    )
    return (
        gaps.dropna()
        .agg(F.array(*ttl_stats).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
