"""Reports over all three shop feeds, partitioned by date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.events import is_event_type
from eventweir.functions.time import utc_date
from eventweir.jobs.shop.feeds import first_validation_error, strip_file_prefix
from eventweir.operators.transforms import MAIN_ROUTE, connect_feeds
from eventweir.schemas import CART_ADD, CART_REMOVE
from eventweir.sources.tables import read_table
from eventweir.streaming.run import Run, resumable

LIVE, FILES, VIEWS = FEEDS = "cart_events", "cart_file_events", "catalog_events"


@resumable
def shop_daily_product_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write views, units added and removed, and distinct shoppers per date and product to the ``report`` table.

    Resent events are deduplicated, and the live feed takes precedence over the file feed. Invalid rows are written
    in full to ``quarantine``, tagged with their feed name. Each run overwrites both tables.
    """
    rows = connect_feeds(
        {name: read_table(spark, data_dir, name) for name in FEEDS}, tag="feed"
    )
    feed = F.col("feed")
    product_id = F.when(feed == FILES, strip_file_prefix("sku")).otherwise(
        F.coalesce("sku", "product_id")
    )
    has_required_fields = (
        (F.col("user_id") != "") & (product_id != "") & F.isnotnull("ts")
    )
    is_valid = (
        has_required_fields
        & ((feed == VIEWS) | (first_validation_error() == MAIN_ROUTE))
    ).eqNullSafe(True)
    run.publish(rows.filter(~is_valid), "quarantine")

    def sum_units(feed_name: str) -> Column:
        return F.sum(F.when(feed == feed_name, F.col("quantity")))

    event_key = ["event_type", "user_id", "product_id", "ts"]
    deduped = (
        rows.filter(is_valid)
        .withColumn("product_id", product_id)
        .select(*event_key, "feed", "quantity")
        .distinct()
    )
    events = deduped.groupBy(*event_key).agg(
        F.coalesce(sum_units(LIVE), sum_units(FILES)).alias("units")
    )
    report = events.groupBy(utc_date("ts").alias("event_date"), "product_id").agg(
        F.count_if(F.isnull("event_type")).alias("views"),
        F.sum(F.when(is_event_type(CART_ADD), F.col("units")).otherwise(0)).alias(
            "units_added"
        ),
        F.sum(F.when(is_event_type(CART_REMOVE), F.col("units")).otherwise(0)).alias(
            "units_removed"
        ),
        F.count_distinct("user_id").alias("shoppers"),
    )
    return run.publish(report, "report", partition_by=["event_date"])
