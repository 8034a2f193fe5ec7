"""Cart contents, running balances, trending products and market basket analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.keyed import ColumnProcessor, KeyedProcessor, SplittableProcessor
from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import HOUR, MINUTE, SECOND, window_start
from eventweir.operators.baskets import find_frequent_pairs
from eventweir.operators.keys import top_per_key
from eventweir.operators.transforms import explode_range
from eventweir.operators.windows import aggregate_windows
from eventweir.schemas import CART_ADD, CART_REMOVE
from eventweir.sinks.tables import KeyedTable
from eventweir.sources.tables import read_table
from eventweir.streaming.custom import stream_keyed
from eventweir.streaming.replay import replay
from eventweir.streaming.run import Run, resumable

CART_LINE_KEY = ["user_id", "sku"]


@resumable
def purchased_units(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Explode each cart addition into one row per unit."""
    adds = run.stream(data_dir, "cart_events").filter(is_event_type(CART_ADD))
    units = explode_range(adds, "unit_no", F.col("quantity"))
    return run.to_files(
        units.selectExpr("seq", "int(unit_no) AS unit_no", "sku"), "units"
    )


class CartBalance(SplittableProcessor):
    """Maintain a running balance of ``change`` per key, clamped at zero."""

    state_schema = "balance bigint"
    output_schema = (
        "seq bigint, user_id string, sku string, balance bigint, excess bigint"
    )

    def step(self, key, state, row, emit):
        unclamped = (state[0] if state else 0) + row.change
        balance = max(unclamped, 0)
        emit((row.seq, *key, balance, balance - unclamped))
        return (balance,)

    def summarize(self, key, rows):
        """Reduce a chunk of rows to ``(net, floor)``.

        The chunk maps a starting balance ``b`` to ``max(b + net, floor)``, where ``floor`` is its result for 0.
        """
        net = floor = 0
        for row in rows:
            net = net + row.change
            floor = max(floor + row.change, 0)
        return net, floor

    def advance(self, key, state, summary):
        net, floor = summary
        return (max((state[0] if state else 0) + net, floor),)


def build_cart_balance_processor() -> ColumnProcessor:
    """Build the column-expression equivalent of ``CartBalance``.

    The balance is the cumulative net change minus its running minimum, with that minimum capped at zero.
    """
    net_sql = "(coalesce(net, 0) + change)"
    min_net_sql = f"least(0, lowest, {net_sql})"
    output_exprs = (
        f"{net_sql} - {min_net_sql} AS balance",
        f"least(0, lowest) - {min_net_sql} AS excess",
    )
    stages = {"net": M.total("change")}, {"lowest": M.minimum(F.expr(net_sql))}
    return ColumnProcessor(
        stages, lambda rows: rows.selectExpr("seq", *CART_LINE_KEY, *output_exprs)
    )


@resumable
def cart_running_balance(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    logic: KeyedProcessor | ColumnProcessor | None = None,
) -> DataFrame:
    """Emit the running balance per user and SKU after each cart change, using a pluggable keyed processor.

    Units removed beyond the current balance are reported as ``excess`` and are not carried forward.
    """
    changes = extract_cart_changes(run.stream(data_dir, "cart_events"))
    return stream_keyed(
        changes, run, CART_LINE_KEY, ["seq"], logic or build_cart_balance_processor()
    )


@resumable
def cart_contents_merge(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert net units per user and SKU into the ``contents`` table and return the positive totals.

    Negative totals stay in the table, since a removal may arrive before its addition.
    """
    measures = {"units": M.total("change"), "last_seq": M.maximum("seq")}
    contents_table = KeyedTable.folding(run.table("contents"), CART_LINE_KEY, measures)
    changes = extract_cart_changes(run.stream(data_dir, "cart_events"))
    run.each_batch(
        changes.select(*CART_LINE_KEY, *M.input_exprs(measures)), contents_table.merge
    )
    return contents_table.read().filter("units > 0")


def cart_contents_merge_resumed(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3
) -> DataFrame:
    """Replay the stored feed through ``cart_contents_merge`` in ``deliveries`` batches, restarting for each."""
    return replay(
        spark,
        data_dir,
        "cart_events",
        cart_contents_merge,
        by="seq",
        deliveries=deliveries,
    )


@resumable
def trending_products(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    size: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    places: int = 3,
    disorder: timedelta | None = None,
) -> DataFrame:
    """Return the top ``places`` products by units added per sliding window, breaking ties by ascending SKU.

    Only each micro-batch's top N is stored. Totals only increase, so a product in the final top N was also in
    the top N of the last micro-batch that updated it.
    """

    def get_top_products(totals: DataFrame) -> DataFrame:
        return top_per_key(totals, ["window_start"], [F.desc("units"), "sku"], places)

    adds = (
        run.stream(data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .filter("sku IS NOT NULL AND quantity > 0")
    )
    units = F.sum("quantity").alias("units")
    totals = aggregate_windows(
        adds,
        "ts",
        size,
        [units],
        slide=slide,
        keys=["sku"],
        disorder=run.tolerance(disorder),
    )
    candidates = run.keep_current(
        totals, "leaders", ["window_start", "sku"], shortlist=get_top_products
    )
    return get_top_products(candidates).select("window_start", "place", "sku", "units")


def products_added_together(
    spark: SparkSession, data_dir: str, *, size: timedelta = 5 * SECOND
) -> DataFrame:
    """Find frequent product pairs and their lift, treating one user's additions in one window as a basket."""
    adds = (
        read_table(spark, data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .dropna(subset=[*CART_LINE_KEY, "ts"])
    )
    basket_id = F.concat_ws(" ", F.unix_micros(window_start("ts", size)), "user_id")
    pairs = find_frequent_pairs(
        adds.select(basket_id.alias("basket"), F.col("sku").alias("item"))
    )
    return pairs.withColumnsRenamed({"item_a": "sku_a", "item_b": "sku_b"})


def extract_cart_changes(events: DataFrame) -> DataFrame:
    """Return valid additions and removals with the quantity as a signed ``change`` column."""
    valid = (
        events.filter(is_event_type(CART_ADD, CART_REMOVE))
        .filter("quantity > 0")
        .dropna(subset=CART_LINE_KEY)
    )
    quantity = F.col("quantity").cast("long")
    return valid.select(
        "seq",
        *CART_LINE_KEY,
        F.when(is_event_type(CART_ADD), quantity).otherwise(-quantity).alias("change"),
    )
