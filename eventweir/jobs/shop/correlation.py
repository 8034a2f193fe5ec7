"""Jobs that correlate cart events with product views: joins, running counts, sessions and conversions."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.keyed import (
    ColumnProcessor,
    KeyedProcessor,
    SplittableProcessor,
    KeyedCoProcessor,
    connect,
)
from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import MINUTE, SECOND, micros_between, shift, window_start
from eventweir.operators.joins import Interval, as_of_join, interval_join, window_join
from eventweir.operators.transforms import connect_feeds
from eventweir.schemas import CART_ADD
from eventweir.sources.tables import read_table
from eventweir.streaming.custom import stream_keyed
from eventweir.streaming.joins import JoinSide, count_follow_ups, stream_interval_join
from eventweir.streaming.run import Run, resumable
from eventweir.streaming.sessions import stream_sessions

USER_KEY = ["user_id"]
CONVERSION_WINDOW = MINUTE
# Cart events sort before views with the same ingestion time.
ARRIVAL_ORDER = ["ingest_ts", "feed_no", "seq"]

_CART_JOIN_COLUMNS = ("seq AS cart_seq", "user_id", "ts AS cart_ts")
_VIEW_JOIN_COLUMNS = ("seq AS view_seq", "user_id", "ts AS view_ts")


@resumable
def cart_view_window_join(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = 5 * SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Join cart events to product views by user and tumbling ingestion-time window."""
    carts = run.stream(data_dir, "cart_events").selectExpr(
        *_CART_JOIN_COLUMNS, "ingest_ts"
    )
    views = run.stream(data_dir, "catalog_events").selectExpr(
        *_VIEW_JOIN_COLUMNS, "ingest_ts"
    )
    window_end = shift(window_start("ingest_ts", size), size)
    join_sides = JoinSide(carts, "ingest_ts", window_end), JoinSide(
        views, "ingest_ts", window_end
    )
    join_fn = partial(window_join, keys=USER_KEY, time="ingest_ts", size=size)
    joined = stream_interval_join(
        *join_sides, run, join_fn, reach=size, disorder=run.tolerance(disorder)
    )
    return joined.select(
        "cart_seq", "view_seq", "user_id", "window_start", "cart_ts", "view_ts"
    )


@resumable
def cart_view_interval_join(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    distance: timedelta = 2 * SECOND,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Join each cart event to the same user's product views less than ``distance`` before or after it."""
    carts = run.stream(data_dir, "cart_events").selectExpr(*_CART_JOIN_COLUMNS).dropna()
    views = (
        run.stream(data_dir, "catalog_events").selectExpr(*_VIEW_JOIN_COLUMNS).dropna()
    )
    interval = Interval(-distance, distance, include_lower=False, include_upper=False)
    left = JoinSide(carts, "cart_ts", last_partner=shift("cart_ts", distance))
    right = JoinSide(views, "view_ts", last_partner=shift("view_ts", distance))
    join_fn = partial(
        interval_join,
        keys=USER_KEY,
        left_time="cart_ts",
        right_time="view_ts",
        within=interval,
    )
    joined = stream_interval_join(
        left, right, run, join_fn, reach=distance, disorder=run.tolerance(disorder)
    )
    return joined.select("cart_seq", "view_seq", "user_id", "cart_ts", "view_ts")


def cart_view_interval_inclusive(
    spark: SparkSession,
    data_dir: str,
    *,
    lower: timedelta = -5 * SECOND,
    upper: timedelta = SECOND,
    include_lower: bool = True,
    include_upper: bool = True,
) -> DataFrame:
    """Join cart events to the same user's views where ``view_ts - cart_ts`` is between ``lower`` and ``upper``."""
    carts = read_table(spark, data_dir, "cart_events").selectExpr(*_CART_JOIN_COLUMNS)
    views = read_table(spark, data_dir, "catalog_events").selectExpr(
        *_VIEW_JOIN_COLUMNS
    )
    interval = Interval(lower, upper, include_lower, include_upper)
    joined = interval_join(carts, views, USER_KEY, "cart_ts", "view_ts", interval)
    return joined.select(
        "cart_seq",
        "view_seq",
        "user_id",
        micros_between("cart_ts", "view_ts").alias("offset_us"),
    )


@resumable
def cart_view_running_ratio(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit the running percentage of cart events among all events, one row per event in either feed.

    Events are counted in ingestion order, with cart events first on ties. An event's result is provisional until
    the other feed has caught up with it.
    """
    carts = "(coalesce(carts, 0) + 1 - feed_no)"
    views = "(coalesce(views, 0) + feed_no)"
    metric_exprs = (
        f"{carts} AS carts",
        f"{views} AS views",
        f"double({carts}) * 100 / ({carts} + {views}) AS cart_percent",
    )
    measures = {
        "carts": M.count(F.expr("feed_no = 0")),
        "views": M.count(F.expr("feed_no = 1")),
    }
    side_sql = "IF(feed_no = 0, 'cart', 'view') AS side"
    logic = ColumnProcessor(
        [measures], lambda rows: rows.selectExpr(side_sql, "seq", *metric_exprs)
    )
    events = _read_cart_and_catalog_streams(run, data_dir).select(*ARRIVAL_ORDER)
    return stream_keyed(
        events, run, [], ARRIVAL_ORDER, logic, in_step=True, name="ratios"
    )


class ViewsSinceCartEvent(KeyedCoProcessor, SplittableProcessor):
    """Count views per user, emitting and resetting the count on each cart event."""

    state_schema = "views bigint, last_product_id string"
    output_schema = "seq bigint, user_id string, views bigint, last_product_id string"

    def on_first(self, key, state, row, emit):
        emit((row.seq, row.user_id, *(state or (0, None))))
        return None

    def on_second(self, key, state, row, emit):
        return (state[0] if state else 0) + 1, row.product_id

    def summarize(self, key, rows):
        """Return whether a chunk of rows resets the state, and its final state when starting from empty state."""
        has_reset, state = False, None
        for row in rows:
            has_reset |= row.feed_no == 0
            state = self.step(key, state, row, lambda output: None)
        return has_reset, state

    def advance(self, key, state, summary):
        has_reset, chunk_state = summary
        if has_reset or state is None:
            return chunk_state
        return (
            state
            if chunk_state is None
            else (state[0] + chunk_state[0], chunk_state[1])
        )


def build_views_since_cart_processor() -> ColumnProcessor:
    """Build the column-expression equivalent of ``ViewsSinceCartEvent``.

    Each cart event emits the cumulative view count minus its value at the previous cart event.
    """
    is_view = F.expr("feed_no = 1")
    last_view = M.maximum(F.when(is_view, F.struct(*ARRIVAL_ORDER, "product_id")))
    views_at_last_cart = M.maximum(F.when(~is_view, F.col("viewed")))
    # First-stage values are shuffled with the rows, so compute the wide struct in the second stage.
    stages = {"viewed": M.count(is_view)}, {
        "last": last_view,
        "reported": views_at_last_cart,
    }
    views_sql = "coalesce(viewed, 0) - coalesce(reported, 0)"
    output_exprs = (
        "seq",
        "user_id",
        f"{views_sql} AS views",
        f"IF({views_sql} > 0, last.product_id, NULL) AS last_product_id",
    )
    return ColumnProcessor(
        stages, lambda rows: rows.filter(~is_view).selectExpr(*output_exprs)
    )


@resumable
def views_between_cart_events(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    logic: KeyedProcessor | ColumnProcessor | None = None,
) -> DataFrame:
    """For each cart event, count the user's views since their previous one, using a pluggable two-feed processor.

    A cart event's result is provisional until the view feed has caught up with it.
    """
    events = (
        _read_cart_and_catalog_streams(run, data_dir)
        .dropna(subset=USER_KEY)
        .select(*ARRIVAL_ORDER, "user_id", "product_id")
    )
    return stream_keyed(
        events,
        run,
        USER_KEY,
        ARRIVAL_ORDER,
        logic or build_views_since_cart_processor(),
        in_step=True,
    )


@resumable
def shopper_sessions(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    gap: timedelta = 30 * MINUTE,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Sessionize each user's views and cart events, starting a new session after more than ``gap`` of inactivity."""
    feeds = {
        "cart": run.stream(data_dir, "cart_events").select(
            "user_id", "ts", "event_type"
        ),
        "view": run.stream(data_dir, "catalog_events").select("user_id", "ts"),
    }
    is_view = F.expr("side = 'view'")
    measures = {
        "views": M.count(is_view),
        "cart_rows": M.count(~is_view),
        "adds": M.count(is_event_type(CART_ADD)),
    }
    events = connect_feeds(feeds).dropna(subset=USER_KEY)
    watermark_delay = run.tolerance(disorder)
    return stream_sessions(
        events,
        run,
        USER_KEY,
        "ts",
        gap,
        measures,
        disorder=watermark_delay,
        feeds=[is_view, ~is_view],
    ).all()


def add_view_attribution(
    spark: SparkSession, data_dir: str, *, lookback: timedelta = 30 * MINUTE
) -> DataFrame:
    """Attribute each addition to the user's latest view of that product at most ``lookback`` earlier, if any."""
    adds = (
        read_table(spark, data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .selectExpr(*_CART_JOIN_COLUMNS, "sku")
    )
    views = read_table(spark, data_dir, "catalog_events").selectExpr(
        *_VIEW_JOIN_COLUMNS, "product_id AS sku"
    )
    attributed = as_of_join(
        adds, views, [*USER_KEY, "sku"], "cart_ts", "view_ts", tolerance=lookback
    )
    delay = micros_between("view_ts", "cart_ts").alias("delay_us")
    return attributed.select("cart_seq", "user_id", "sku", "view_seq", delay)


@resumable
def product_view_conversion(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    span: timedelta = CONVERSION_WINDOW,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Compute each product's conversion rate: the share of views where the viewer adds it within ``span``."""
    views = run.stream(data_dir, "catalog_events").drop("ingest_ts")
    adds = (
        run.stream(data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .withColumnRenamed("sku", "product_id")
    )
    join_keys = [*USER_KEY, "product_id"]
    watermark_delay = run.tolerance(disorder)
    counts = count_follow_ups(
        views,
        adds,
        run,
        join_keys,
        "ts",
        span,
        by=["product_id"],
        disorder=watermark_delay,
    )
    rate_sql = "followed / leads AS conversion_rate"
    return counts.selectExpr(
        "product_id", "leads AS views", "followed AS converted", rate_sql
    )


def _read_cart_and_catalog_streams(run: Run, data_dir: str) -> DataFrame:
    return connect(
        run.stream(data_dir, "cart_events"), run.stream(data_dir, "catalog_events")
    )
