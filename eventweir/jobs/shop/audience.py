"""Audience metrics: active users, product reach and PageRank over browsing transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweir.functions.time import HOUR, MINUTE, micros, micros_between, utc_date
from eventweir.operators.page_rank import page_rank
from eventweir.operators.running import with_previous
from eventweir.operators.sketches import distinct_sketch
from eventweir.operators.windows import aggregate_windows, with_watermark
from eventweir.sinks.tables import KeyedTable
from eventweir.sources.tables import read_table
from eventweir.streaming.run import Run, resumable

VIEW_COLUMNS = ["user_id", "product_id", "ts"]
SESSION_GAP = 30 * MINUTE


@resumable
def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = HOUR,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Estimate distinct users per tumbling window across both feeds. Each window's state is one small HLL sketch."""
    carts, views = (
        with_watermark(
            run.stream(data_dir, feed).select("user_id", "ts").dropna(),
            "ts",
            run.tolerance(disorder),
        )
        for feed in ("cart_events", "catalog_events")
    )
    agg_exprs = [
        F.count("*").alias("events"),
        F.hll_sketch_estimate(distinct_sketch("user_id")).alias("users"),
    ]
    window_counts = aggregate_windows(carts.unionByName(views), "ts", size, agg_exprs)
    return run.keep_current(window_counts, "windows", ["window_start"]).drop(
        "window_end"
    )


@resumable
def approx_weekly_reach(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, days: int = 7
) -> DataFrame:
    """Estimate distinct viewers per product over a trailing window of ``days`` days, for each date with views.

    New views are merged into one stored HLL sketch per product and date. Reach is computed from the sketches alone.
    """
    group_keys = ["product_id", "view_date"]

    def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
        viewer_sketch = F.hll_union_agg("viewers").alias("viewers")
        return partial_aggregates.groupBy(*group_keys).agg(
            F.sum("views").alias("views"), viewer_sketch
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        viewer_sketch = distinct_sketch("user_id").alias("viewers")
        daily_table.merge(
            batch.groupBy(*group_keys).agg(F.count("*").alias("views"), viewer_sketch),
            batch_id,
            unique=True,
        )

    daily_table = KeyedTable(run.table("daily_viewers"), group_keys, merge_aggregates)
    views = run.stream(data_dir, "catalog_events").dropna(subset=VIEW_COLUMNS)
    run.each_batch(
        views.select("product_id", utc_date("ts").alias("view_date"), "user_id"),
        upsert_batch,
    )

    trailing_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("view_date"))
        .rangeBetween(1 - days, 0)
    )
    reach = F.hll_sketch_estimate(
        F.hll_union_agg("viewers").over(trailing_window)
    ).alias("reach")
    return daily_table.read().select(*group_keys, "views", reach)


def product_browse_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = SESSION_GAP,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score products with PageRank over the graph of user transitions between product pages."""
    views = read_table(spark, data_dir, "catalog_events").dropna(subset=VIEW_COLUMNS)
    edges = build_product_transitions(views, gap).withColumn("weight", F.lit(1))
    scores = page_rank(
        views.selectExpr("product_id AS node"), edges, iterations, damping
    )
    return scores.withColumnRenamed("node", "product_id")


def build_product_transitions(
    views: DataFrame, gap: timedelta | None = None
) -> DataFrame:
    """Return a ``(source, target)`` edge for each pair of consecutive views of different products by one user.

    If ``gap`` is set, the two views must be at most ``gap`` apart.
    """
    lagged_views = with_previous(
        views.select("seq", *VIEW_COLUMNS), ["user_id"], ["ts", "seq"], ["product_id"]
    )
    if gap is not None:
        lagged_views = lagged_views.filter(
            micros_between("previous.ts", "ts") <= micros(gap)
        )
    return lagged_views.selectExpr(
        "previous.product_id AS source", "product_id AS target"
    ).filter("source != target")
