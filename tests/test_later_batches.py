"""What a job does with input that comes later: old files, lagging feeds, rows out of order, and what that costs."""

from __future__ import annotations

import os
import random
import time
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from eventweir.functions.time import MILLISECOND, MINUTE, SECOND
from eventweir.jobs.catalog import JOBS
from eventweir.jobs.game import registrations
from eventweir.jobs.messaging import lines, topics
from eventweir.jobs.shop import alerts, carts, correlation, traffic, users
from eventweir.plans.lineage import cached
from eventweir.schemas import CART_ADD, CART_REMOVE
from eventweir.sinks.tables import BatchTable
from eventweir.streaming.order import BatchOrderValidator, OutOfOrder
from eventweir.streaming.run import Run
from tests.feeds import Inbox, at, cart, collect_sorted_rows, view

HALF_SECOND = 500 * MILLISECOND


@pytest.fixture
def run(run):
    """A run that takes each file of a feed as a micro-batch of its own."""
    return replace(run, files_per_batch=1)


def make_inbox_and_run(spark, folder: Path) -> tuple[Inbox, Run]:
    return Inbox(folder / "inbox"), Run(
        spark, str(folder / "output"), str(folder / "checkpoint"), files_per_batch=1
    )


def count_scanned_rows(rows: DataFrame) -> int:
    """How many rows the Parquet reader decodes to give these."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture
def state_reads(monkeypatch) -> list[int]:
    """The rows that are decoded for each read of earlier batches' tables."""
    reads, before = [], BatchTable.before

    def measured(*arguments, **options):
        if (rows := before(*arguments, **options)) is not None:
            reads.append(count_scanned_rows(rows))
        return rows

    monkeypatch.setattr(BatchTable, "before", measured)
    return reads


def test_files_a_month_old_are_read_once(spark, inbox, run, tmp_path):
    text, (_, text_run) = tmp_path / "text", make_inbox_and_run(
        spark, tmp_path / "text-job"
    )
    text.mkdir()
    for name in "new", "old", None:
        known = set(tmp_path.rglob("*"))
        if name:
            (text / name).write_text(name)
            inbox.deliver("cart_events", [cart(user=name, quantity=3)])
        for file in set(tmp_path.rglob("*")) - known if name == "old" else ():
            os.utime(file, (0, time.time() - 30 * 86_400))
        counts = lines.text_folder_ingest(spark, str(text), text_run)
        warnings = alerts.quantity_alerts(
            spark, inbox.path, replace(run, files_per_batch=None)
        )
    assert collect_sorted_rows(counts) == [("new", 1), ("old", 1)]
    assert collect_sorted_rows(warnings, "user_id") == [("new",), ("old",)]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (traffic.cart_count_trigger, ["seq", "events"], [(5, 5), (11, 10), (17, 15)]),
        (
            traffic.cart_purging_trigger,
            ["firing", "first_seq", "last_seq"],
            [(1, 1, 5), (2, 6, 11), (3, 12, 17)],
        ),
    ],
)
def test_a_released_window_counts_on(spark, inbox, run, job, columns, expected):
    for batch in (
        [*[cart(0)] * 6, cart(70)],
        [*[cart(1)] * 5, cart(140)],
        [cart(2)] * 4,
    ):
        inbox.deliver("cart_events", batch)
    assert collect_sorted_rows(job(spark, inbox.path, run), *columns) == expected


def compute_reference_results(feeds: dict[str, list[dict]]) -> dict[str, list[tuple]]:
    """The results of the jobs over two feeds, from a loop over all rows in order of arrival."""
    results = {name: [] for name in TWO_FEED_JOBS}
    counts = {"cart": 0, "view": 0}
    unreported = {}
    limit = 0
    limits = {}
    sides = {"thresholds": "a change", "cart_events": "cart", "catalog_events": "view"}
    arrivals = [
        (row["ingest_ts"], sides[feed], seq, row)
        for feed in feeds
        for seq, row in enumerate(feeds[feed], 1)
    ]
    for _, side, seq, row in sorted(arrivals):
        if side == "a change":
            limit = limit if row["threshold"] is None else row["threshold"]
            limits[CART_REMOVE if seq % 2 else CART_ADD] = row["threshold"] or 0
            continue
        counts[side] += 1
        percent = counts["cart"] * 100 / sum(counts.values())
        results["cart_view_running_ratio"].append(
            (side, seq, *counts.values(), percent)
        )
        views, product = unreported.pop(row["user_id"], (0, None))
        if side == "view":
            unreported[row["user_id"]] = views + 1, row["product_id"]
            continue
        results["views_between_cart_events"].append(
            (seq, row["user_id"], views, product)
        )
        event = (seq, row["user_id"], row["sku"], row["quantity"])
        is_add = row["event_type"] == CART_ADD
        if is_add and row["quantity"] > limit:
            results["changing_threshold_alerts"].append((*event, limit))
        if row["quantity"] > (own_limit := limits.get(row["event_type"], 0)):
            results["named_rule_alerts"].append(
                (*event, "add-limit" if is_add else "remove-limit", own_limit)
            )
    return results


TWO_FEED_JOBS = (
    "cart_view_running_ratio",
    "views_between_cart_events",
    "changing_threshold_alerts",
    "named_rule_alerts",
)


@pytest.mark.parametrize("job", TWO_FEED_JOBS)
def test_either_feed_may_lag_behind_the_other(spark, tmp_path, ahead, request, job):
    draw = random.Random(5)
    pick = draw.choice
    seconds = lambda: sorted(draw.choices(range(12), k=30))
    types = [CART_ADD, CART_REMOVE]
    limits = [None, 1, 3, 9]
    feeds = {
        "cart_events": [
            cart(s, pick("ab"), pick(range(6)), event_type=pick(types))
            for s in seconds()
        ],
        "catalog_events": [view(s, pick("ab"), pick("xyz")) for s in seconds()],
        "thresholds": [
            {"valid_from": at(s), "ingest_ts": at(s), "threshold": pick(limits)}
            for s in seconds()
        ],
    }
    # The cart feed is ahead at first and behind in the end, and most cuts fall among the rows of one instant.
    cuts = {
        "cart_events": [0, 14, 15, 19, 30],
        "catalog_events": [0, 4, 23, 30],
        "thresholds": [0, 0, 9, 28, 30],
    }

    def deliver_and_run(name):
        inbox, run = make_inbox_and_run(spark, tmp_path / name)
        for feed, rows in feeds.items():
            for start, end in pairwise(cuts[feed]):
                inbox.deliver(feed, rows[start:end])
        return collect_sorted_rows(JOBS[name](spark, inbox.path, run))

    assert ahead(request.node, deliver_and_run) == sorted(
        compute_reference_results(feeds)[job]
    )


def test_a_provisional_alert_is_withdrawn_when_the_control_feed_catches_up(
    spark, inbox, run
):
    inbox.deliver("thresholds", [{"valid_from": at(0), "threshold": 1}])
    inbox.deliver("cart_events", [cart(4, quantity=3), cart(10, quantity=3)])
    assert collect_sorted_rows(
        alerts.changing_threshold_alerts(spark, inbox.path, run), "seq"
    ) == [(1,), (2,)]
    assert run.table("applied").read().isEmpty()
    inbox.deliver("thresholds", [{"valid_from": at(5), "threshold": 9}])
    result = alerts.changing_threshold_alerts(spark, inbox.path, run)
    assert (
        collect_sorted_rows(result, "seq")
        == collect_sorted_rows(run.table("applied").read(), "seq")
        == [(1,)]
    )


def test_a_silent_feed_is_waited_for_only_so_long(spark, inbox, run):
    inbox.deliver("catalog_events", [])
    inbox.deliver("cart_events", [cart(0), cart(30), cart(61)])
    impatient = replace(run, max_wait=MINUTE)
    handlers = correlation.ViewsSinceCartEvent()
    assert (
        correlation.views_between_cart_events(
            spark, inbox.path, impatient, handlers
        ).count()
        == 3
    )
    assert collect_sorted_rows(run.table("emitted").read(), "seq") == [(1,)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_views_between_null_empty_and_resent_rows(spark, inbox, run, files_per_batch):
    batches = (
        (
            [cart(1, None), cart(2, "")],
            [view(0, None), view(1, "", ""), *[view(3, seq=9)] * 2],
        ),
        ([], []),
        (
            [cart(4, sku=None, ts=None), *[cart(6, seq=9)] * 2],
            [view(5), view(5, product=None), view(6)],
        ),
    )
    for events, views in batches:
        inbox.deliver("cart_events", events)
        inbox.deliver("catalog_events", views)
    result = correlation.views_between_cart_events(
        spark, inbox.path, replace(run, files_per_batch=files_per_batch)
    )
    assert collect_sorted_rows(result) == [
        (2, "", 1, ""),
        (3, "ann", 2, "boots"),
        (9, "ann", 0, None),
        (9, "ann", 2, None),
    ]


ORDERED_JOBS = (
    "user_running_count",
    "user_running_type_counts",
    "user_last_hour_activity",
    "cart_running_balance",
    "cart_purging_trigger",
    "cart_periodic_watermark_counts",
    "cart_view_running_ratio",
    "changing_threshold_alerts",
)


@pytest.mark.parametrize("job", ORDERED_JOBS)
def test_a_batch_that_falls_behind_is_refused(spark, tmp_path, ahead, request, job):
    def deliver_and_run(name):
        inbox, run = make_inbox_and_run(spark, tmp_path / name)
        for seqs in (3, 4), (1, 2):
            inbox.deliver("cart_events", [cart(seq, seq=seq) for seq in seqs])
            inbox.deliver("catalog_events", [view(9)])
            inbox.deliver("thresholds", [{"valid_from": at(seqs[1]), "threshold": 0}])
        JOBS[name](spark, inbox.path, run)

    with pytest.raises(StreamingQueryException, match="batch 1 is out of order"):
        ahead(request.node, deliver_and_run)


def test_a_refused_batch_can_be_taken_as_having_arrived_later(spark, inbox, run):
    for seq in 2, 1:
        inbox.deliver("cart_events", [cart(seq=seq)])
    with pytest.raises(StreamingQueryException):
        users.user_running_count(spark, inbox.path, run)
    result = users.user_running_count(spark, inbox.path, replace(run, any_order=True))
    assert collect_sorted_rows(result, "seq", "events") == [(1, 2), (2, 1)]


def test_the_order_of_a_batch_is_found_in_the_stage_that_caches_it(spark, run):
    batches = BatchOrderValidator(run, ["id"])
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", "order")
    try:
        for batch_id in range(2):
            with cached(
                spark.range(100 * batch_id, 100 * batch_id + 100, numPartitions=4)
            ) as batch:
                batches.due(batch, batch_id)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    assert [
        len(tracker.getJobInfo(job).stageIds)
        for job in tracker.getJobIdsForGroup("order")
    ] == [1, 1]


def test_one_row_behind_the_furthest_so_far_is_enough_to_refuse_a_batch(spark, run):
    def due(batch_id, *rows):
        BatchOrderValidator(run, ["tick", "seq"]).due(
            spark.createDataFrame(rows, "tick int, seq bigint"), batch_id
        )

    due(0)
    due(1, (None, 1), (2, 2**40), (1, 2**50), (2, None))
    due(2)
    due(3, (2, 2**40), (2, 2**40))
    with pytest.raises(OutOfOrder):
        due(4, (3, 0), (2, 2**40 - 1), (2, 2**40 + 1))


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_balances_of_null_empty_and_resent_rows(spark, inbox, run, files_per_batch):
    unusable = [cart(user=None), cart(sku=None), cart(quantity=None), cart(quantity=0)]
    removal = cart(quantity=2, event_type=CART_REMOVE, seq=9)
    for batch in (
        [cart(quantity=3), cart(user="", sku=""), *unusable, removal],
        [],
        [removal, removal, cart(seq=10)],
    ):
        inbox.deliver("cart_events", batch)
    result = carts.cart_running_balance(
        spark, inbox.path, replace(run, files_per_batch=files_per_batch)
    )
    expected = [(1, 3, 0), (2, 1, 0), (9, 0, 1), (9, 0, 2), (9, 1, 0), (10, 1, 0)]
    assert collect_sorted_rows(result, "seq", "balance", "excess") == expected


def test_rows_behind_the_watermark_join_sessions_that_are_still_open(
    spark, inbox, tmp_path
):
    removal = cart(99, event_type=CART_REMOVE)
    for event, seconds in (
        (cart(0), [0]),
        (cart(100, "bo"), [0.9, 1.8]),
        (removal, [1]),
        (cart(4000, None), []),
    ):
        inbox.deliver("cart_events", [event])
        inbox.deliver("catalog_events", [view(100, "bo")])
        inbox.deliver(
            "server_events",
            [{"event_type": "any", "ts": at(second)} for second in seconds],
        )

    def result(job):
        return job(
            spark,
            inbox.path,
            make_inbox_and_run(spark, tmp_path / job.__name__)[1],
            disorder=HALF_SECOND,
        )

    assert collect_sorted_rows(result(alerts.abandoned_cart_alerts), "user_id") == [
        ("bo",)
    ]
    assert collect_sorted_rows(result(correlation.shopper_sessions))[0] == (
        "ann",
        0,
        99,
        0,
        2,
        1,
    )
    assert collect_sorted_rows(
        result(registrations.registrations_sessions), "events"
    ) == [(4,)]


def test_rows_behind_the_watermark_count_while_their_view_can_convert(
    spark, inbox, run
):
    batches = ([cart(100, "bo")], [view(50), view(100, "cy")]), (
        [cart(51)],
        [view(40, "bo"), view(39)],
    )
    for adds, views in batches:
        inbox.deliver("cart_events", adds)
        inbox.deliver("catalog_events", views)
    result = correlation.product_view_conversion(
        spark, inbox.path, run, disorder=HALF_SECOND
    )
    assert collect_sorted_rows(result, "views", "converted") == [(3, 2)]


def test_views_convert_although_their_own_batch_takes_the_watermark_past_them(
    spark, inbox, run
):
    for adds, views in ([1, 300], [0, 301]), ([302, 900], [299, 901]):
        inbox.deliver("cart_events", map(cart, adds))
        inbox.deliver("catalog_events", map(view, views))
    result = correlation.product_view_conversion(
        spark, inbox.path, run, disorder=HALF_SECOND
    )
    assert collect_sorted_rows(result, "views", "converted") == [(4, 3)]


def test_conversion_reads_only_the_stored_additions_that_new_views_can_reach(
    spark, inbox, run, state_reads
):
    for second in 0, 3600:
        inbox.deliver("cart_events", [cart(second + 1)])
        inbox.deliver("catalog_events", [view(second)])
    assert collect_sorted_rows(
        correlation.product_view_conversion(spark, inbox.path, run),
        "views",
        "converted",
    ) == [(2, 2)]
    assert sum(state_reads) == 0


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_conversion_of_null_empty_and_resent_rows(spark, inbox, run, files_per_batch):
    unusable = [view(user=None), view(product=None), view(ts=None)]
    batches = (
        (
            [cart(user=None), cart(sku=None), cart(ts=None), cart(70, "", sku="")],
            [view(0, seq=9)] * 2 + unusable,
        ),
        ([], []),
        (
            [cart(60, quantity=None, seq=9)] * 2,
            [view(9, "", ""), view(10, "", ""), view(61)],
        ),
        ([cart(30)], [view(45)]),
    )
    for adds, views in batches:
        inbox.deliver("cart_events", adds)
        inbox.deliver("catalog_events", views)
    result = correlation.product_view_conversion(
        spark, inbox.path, replace(run, files_per_batch=files_per_batch)
    )
    assert collect_sorted_rows(result) == [("", 2, 1, 0.5), ("boots", 4, 3, 0.75)]


def test_a_checkpoint_refuses_other_parameters_and_other_jobs(spark, inbox, run):
    inbox.deliver("server_events", [{"event_type": "any", "ts": at(4)}])
    registrations.registrations_tumbling(spark, inbox.path, run)
    with pytest.raises(ValueError, match="belongs to"):
        registrations.registrations_tumbling(
            spark, inbox.path, run, size=MINUTE, disorder=SECOND
        )
    with pytest.raises(ValueError, match="belongs to"):
        registrations.event_type_tumbling_counts(spark, inbox.path, run)
    assert run.tolerance(None) is None
    same = registrations.registrations_tumbling(
        spark, inbox.path, run, size=3000 * MILLISECOND, disorder=SECOND
    )
    assert collect_sorted_rows(same) == [(3, 6, 0)]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (users.user_running_count, "totals"),
        (users.user_last_hour_activity, "live_entries"),
    ],
)
def test_a_small_batch_touches_little_of_a_large_state(
    spark, inbox, run, state_reads, job, state
):
    run, columns = replace(run, files_per_batch=None), (
        "-id AS seq",
        "string(id) AS user_id",
    )
    crowd = spark.range(200_000).selectExpr(
        *columns, f"timestamp'{at(0)}' AS ingest_ts"
    )
    crowd.write.parquet(f"{inbox.path}/cart_events.parquet")
    job(spark, inbox.path, run)
    inbox.deliver("cart_events", [cart(1, "17"), cart(1, "4711"), cart(1, None)])
    assert [
        row[2]
        for row in collect_sorted_rows(job(spark, inbox.path, run).filter("seq > 0"))
    ] == [2, 2, 1]
    assert 0 < sum(state_reads) < 15_000 and run.state(state).read_batch(1).count() == 3


def test_a_later_batch_of_a_join_reads_only_the_slots_that_it_can_reach(
    spark, inbox, run, state_reads
):
    run = replace(run, files_per_batch=None)
    times = f"timestamp_seconds({at(0).timestamp()} + id) AS ts"
    spark.range(100_000).selectExpr(
        "id AS seq", "'ann' AS user_id", times
    ).write.parquet(f"{inbox.path}/cart_events.parquet")
    for second in -9, 60:
        inbox.deliver("catalog_events", [view(second)])
        pairs = correlation.cart_view_interval_join(spark, inbox.path, run)
    assert collect_sorted_rows(pairs, "cart_ts") == [(59,), (60,), (61,)]
    assert 0 < sum(state_reads) < 20_000


def test_messages_are_recognised_by_a_bit_per_offset(spark, inbox, run):
    for offsets in range(-64, 600), range(500, 640):
        message = {
            "topic": "events",
            "partition_id": 0,
            "payload": b"x" * 1000,
            "ingest_ts": at(0),
        }
        inbox.deliver(
            "topic_messages",
            [{**message, "log_offset": offset} for offset in offsets] * 2,
        )
    assert collect_sorted_rows(
        topics.topic_strings_read(spark, inbox.path, run), "log_offset"
    ) == list(zip(range(-64, 640)))
    positions = run.state("positions").read()
    assert positions.count() <= 14 and {
        data_type for _, data_type in positions.dtypes
    } == {"bigint"}
