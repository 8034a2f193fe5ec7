"""Tests for watermarks, state eviction, checkpoints and long-running streaming jobs."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventweir.functions.time import MILLISECOND, SECOND
from eventweir.jobs.game import registrations
from eventweir.jobs.messaging.landing import fed_from_topics
from eventweir.jobs.numbers import arithmetic
from eventweir.jobs.shop import (
    alerts,
    audience,
    carts,
    correlation,
    feeds,
    lateness,
    traffic,
    users,
)
from eventweir.schemas import CART_ADD, CART_REMOVE, PLAYER_REGISTERED
from eventweir.sources.topics import Topic
from eventweir.streaming.progress import ProgressLog
from eventweir.streaming.state_store import with_keyed_state
from tests.feeds import at, cart, collect_sorted_rows, view

HALF_SECOND = 500 * MILLISECOND


@pytest.fixture
def run(run):
    """Configure the run to read one file per feed in each micro-batch."""
    return replace(run, files_per_batch=1)


def register(inbox, *batches: list[float]) -> None:
    for seconds in batches:
        inbox.deliver(
            "server_events",
            [{"event_type": PLAYER_REGISTERED, "ts": at(second)} for second in seconds],
        )


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_watermark_delay_defaults_to_half_second_only_in_live_mode(run):
    assert run.tolerance(None) is None
    assert replace(run, live=True).tolerance(None) == HALF_SECOND
    assert replace(run, live=True).tolerance(timedelta(0)) == timedelta(0)


@pytest.mark.parametrize(
    ("disorder", "first_window"), [(HALF_SECOND, 1), (timedelta(0), 1), (None, 2)]
)
def test_late_row_is_dropped_only_after_window_closes(
    spark, inbox, run, disorder, first_window
):
    register(inbox, [1], [5], [5], [2, 3], [100])
    result = registrations.registrations_tumbling(
        spark, inbox.path, run, disorder=disorder
    )
    assert collect_sorted_rows(result) == [
        (0, 3, first_window),
        (3, 6, 3),
        (99, 102, 1),
    ]


def test_watermark_persists_across_restarts(spark, inbox, run):
    register(inbox, [1, 1], [10], [11])
    registrations.registrations_tumbling(spark, inbox.path, run, disorder=2 * SECOND)
    register(inbox, [2])
    assert collect_sorted_rows(
        registrations.registrations_tumbling(spark, inbox.path, run)
    ) == [(0, 3, 2), (9, 12, 2)]
    assert replace(run, live=True).tolerance(None) == 2 * SECOND


def test_sessions_merge_while_open_and_are_final_once_closed(spark, inbox, run):
    register(inbox, [0, 2], [1], [10], [2.5, 7])
    result = registrations.registrations_sessions(
        spark, inbox.path, run, disorder=3 * SECOND
    )
    assert collect_sorted_rows(result, "session_start", "session_end", "events") == [
        (0, 3, 3),
        (7, 8, 1),
        (10, 11, 1),
    ]
    assert collect_sorted_rows(run.table("open").read(), "first_ts") == [(7,), (10,)]


def test_abandoned_cart_is_stored_without_further_user_events(spark, inbox, run):
    inbox.deliver(
        "cart_events",
        [cart(0, "gone"), cart(0, "tidy"), cart(5, "tidy", event_type=CART_REMOVE)],
    )
    inbox.deliver("cart_events", [cart(3600, "other")])
    inbox.deliver("cart_events", [cart(3700, None)])
    result = alerts.abandoned_cart_alerts(spark, inbox.path, run, disorder=HALF_SECOND)
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(run.table("closed").read())
        == [(1, "gone", "boots", 3600)]
    )


def test_events_past_allowed_lateness_go_to_side_output_intact(spark, inbox, run):
    for seconds in ([1, 3.5], [2, 63.499], [2.5, 63.5], [0]):
        inbox.deliver("cart_events", map(cart, seconds))
    assert collect_sorted_rows(
        lateness.late_window_corrections(spark, inbox.path, run)
    )[0] == (0, 1, 2, 1, 3)
    assert collect_sorted_rows(
        run.table("too_late").read(), "seq", "user_id", "ts"
    ) == [(7, "ann", 0)]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (traffic.cart_count_trigger, "totals"),
        (traffic.cart_purging_trigger, "last_groups"),
    ],
)
def test_count_triggers_evict_finished_windows(spark, inbox, run, job, state):
    for batch in ([cart(0)] * 3, [cart(4)] * 3, [cart(65)]):
        inbox.deliver("cart_events", batch)
    assert collect_sorted_rows(
        job(spark, inbox.path, run), "window_start", "events"
    ) == [(0, 5)]
    assert collect_sorted_rows(run.state(state).read(), "window_start") == [(65,)]


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (users.user_history_clear_and_expire, "keyed"),
        (users.user_last_hour_activity, "live_entries"),
    ],
)
def test_idle_users_are_evicted_from_state(spark, inbox, run, job, state):
    inbox.deliver("cart_events", [cart(0, "idle"), cart(1, "recent")])
    inbox.deliver("cart_events", [cart(3600, "new")])
    job(spark, inbox.path, run)
    assert collect_sorted_rows(run.state(state).read(), "user_id") == [
        ("new",),
        ("recent",),
    ]


@pytest.mark.parametrize(
    "job", [correlation.cart_view_interval_join, correlation.cart_view_window_join]
)
def test_joins_wait_for_slower_feed_before_evicting_rows(spark, inbox, run, job):
    for cart_seconds, view_seconds in (
        ([10, 100], [0]),
        ([100.5], [11, 101]),
        ([], [10.5]),
    ):
        inbox.deliver("cart_events", map(cart, cart_seconds))
        inbox.deliver("catalog_events", map(view, view_seconds))
    joined_df = job(spark, inbox.path, run, disorder=HALF_SECOND)
    assert collect_sorted_rows(joined_df, "cart_ts", "view_ts") == [
        (10, 11),
        (100, 101),
        (100.5, 101),
    ]
    assert collect_sorted_rows(run.state("held_rows").read(), "cart_ts", "view_ts") == [
        (None, 101),
        (100, None),
        (100.5, None),
    ]


def test_interleaved_feeds_stay_aligned_regardless_of_file_boundaries(
    spark, inbox, run
):
    inbox.deliver("cart_events", [cart(0), cart(10)])
    for second in (1, 2, 11):
        inbox.deliver("catalog_events", [view(second)])
    assert collect_sorted_rows(
        correlation.views_between_cart_events(spark, inbox.path, run), "seq", "views"
    ) == [(1, 0), (2, 2)]


def test_pending_views_are_evicted_after_conversion_window_closes(spark, inbox, run):
    batches = (
        ([cart(0, "bo")], [view(0), view(1, "cy")]),
        ([cart(60)], [view(61)]),
        ([cart(500, "bo")], [view(500)]),
    )
    for cart_adds, views in batches:
        inbox.deliver("cart_events", cart_adds)
        inbox.deliver("catalog_events", views)
    result = correlation.product_view_conversion(
        spark, inbox.path, run, disorder=HALF_SECOND
    )
    assert collect_sorted_rows(result) == [("boots", 4, 1, 0.25)]
    assert collect_sorted_rows(run.state("waiting").read(), "ts") == [(500,)]


def test_distinct_users_are_merged_across_batches_and_feeds(spark, inbox, run):
    for second, user in (
        (0, "ann"),
        (1, "bo"),
        (7200, "cy"),
        (7201, "cy"),
        (2, "late"),
    ):
        inbox.deliver("cart_events", [cart(second, user)])
        inbox.deliver("catalog_events", [view(second, "")])
    result = audience.approx_active_users(spark, inbox.path, run, disorder=HALF_SECOND)
    assert collect_sorted_rows(result) == [(0, 4, 3), (7200, 4, 2)]


def test_custom_window_function_runs_when_window_closes(spark, inbox, run):
    for batch in (
        [cart(0, quantity=1)],
        [cart(10, quantity=4)],
        [cart(3601, quantity=9)],
        [cart(20, quantity=7)],
    ):
        inbox.deliver("cart_events", batch)
    result = traffic.window_median_and_pause(
        spark, inbox.path, run, disorder=HALF_SECOND
    )
    assert collect_sorted_rows(result) == [
        ("ann", 0, 2, 2.5, 10_000_000),
        ("ann", 3600, 1, 9.0, None),
    ]
    assert collect_sorted_rows(run.state("open_rows").read(), "ts") == [(3601,)]


def test_custom_aggregate_drops_rows_for_closed_windows(spark, inbox, run):
    for batch in (
        [cart(0, quantity=1), cart(60.4)],
        [cart(1, quantity=3), cart(60.5)],
        [cart(2, quantity=50)],
    ):
        inbox.deliver("cart_events", batch)
    result = traffic.window_quantity_stats(spark, inbox.path, run, disorder=HALF_SECOND)
    assert collect_sorted_rows(result) == [(0, 2, 4, 2.0, 1.0), (60, 2, 2, 1.0, 0.0)]


def test_null_ingest_ts_defaults_to_processing_time(spark, inbox, run):
    inbox.deliver("cart_events", [cart(ingest_ts=None)] * 5)
    started_at = datetime.now(timezone.utc)
    (firing,) = traffic.cart_count_trigger(spark, inbox.path, run).toArrow().to_pylist()
    assert started_at < firing["window_end"] and firing["window_start"] <= datetime.now(
        timezone.utc
    )


@pytest.mark.parametrize(
    "job",
    [
        users.user_running_count,
        traffic.cart_arrival_time_counts,
        alerts.quantity_alerts,
    ],
)
def test_job_runs_on_empty_input_directory(spark, inbox, run, job):
    Path(inbox.path, "cart_events.parquet").mkdir(parents=True)
    assert job(spark, inbox.path, run).count() == 0
    inbox.deliver("cart_events", [cart(quantity=3)])
    assert job(spark, inbox.path, run).count() == 1


def test_restart_does_not_reread_processed_files(spark, inbox, run):
    inbox.deliver("number_feed", [{"n": 2}, {"n": 4}])
    arithmetic.parity_running_sum(spark, inbox.path, run)
    for file in Path(inbox.path).glob("*/*.parquet"):
        file.write_text("made unreadable for the test")
    inbox.deliver("number_feed", [{"n": 6}])
    assert collect_sorted_rows(
        arithmetic.parity_running_sum(spark, inbox.path, run), "running_sum"
    ) == [(2,), (6,), (12,)]


@pytest.mark.parametrize(
    "job", [traffic.cart_arrival_time_counts, feeds.cart_daily_archive]
)
def test_read_only_run_consumes_no_input_and_writes_nothing(
    spark, inbox, run, tmp_path, job
):
    inbox.deliver("cart_events", [cart()])
    job(spark, inbox.path, run)
    inbox.deliver("cart_events", [cart()])
    files_before = set(tmp_path.glob("output/**/*"))
    assert collect_sorted_rows(
        job(spark, inbox.path, replace(run, live=True, read_only=True)), "events"
    ) == [(1,)]
    assert (
        set(tmp_path.glob("output/**/*")) == files_before
        and run.tolerance(None) is None
    )


def test_live_job_applies_threshold_update(spark, inbox, run):
    inbox.deliver("thresholds", [{"valid_from": at(0), "threshold": 5}])
    inbox.deliver("cart_events", [cart(1, quantity=3), cart(1, quantity=6)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            alerts.changing_threshold_alerts,
            spark,
            inbox.path,
            replace(run, live=True, interval=SECOND),
        )
        try:
            wait_until(lambda: run.table("applied").last_batch == 0)
            inbox.deliver("thresholds", [{"valid_from": at(2), "threshold": 1}])
            wait_until(lambda: run.table("applied").last_batch == 1)
            inbox.deliver("cart_events", [cart(3, quantity=3)])
            wait_until(lambda: Path(run.checkpoint, "commits", "2").exists())
        finally:
            for query in spark.streams.active:
                query.stop()
        assert collect_sorted_rows(future.result(), "quantity", "threshold") == [
            (3, 1),
            (6, 5),
        ]


def test_live_job_consumes_topic_and_propagates_source_failure(spark, inbox, run):
    def publish(offset):
        payload = f"{CART_ADD},ann,boots,9,0".encode()
        message = {
            "topic": "events",
            "partition_id": 0,
            "log_offset": offset,
            "payload": payload,
            "ingest_ts": at(0),
        }
        inbox.deliver("topic_messages", [message])

    def run_live_job():
        live_run = replace(run, live=True, interval=SECOND, files_per_batch=None)
        with fed_from_topics(
            live_run, inbox.path, {"cart_events": Topic("events")}
        ) as topic_run:
            alerts.quantity_alerts(spark, inbox.path, topic_run)

    publish(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_live_job)
        try:
            wait_until(Path(run.checkpoint, "commits", "0").exists)
            publish(1)
            wait_until(lambda: spark.read.parquet(f"{run.output}/alerts").count() == 2)
            Path(inbox.path, "topic_messages.parquet", "broken.parquet").write_text(
                "made unreadable for the test"
            )
            assert isinstance(future.exception(timeout=120), StreamingQueryException)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_state_store_ttl_uses_processing_time(spark, inbox, run):
    def read_balances() -> list[tuple]:
        stored_df = spark.read.schema("seq bigint, balance bigint").parquet(
            f"{run.output}/balances"
        )
        return collect_sorted_rows(stored_df)

    inbox.deliver("cart_events", [cart(), cart()])
    changes_df = carts.extract_cart_changes(run.stream(inbox.path, "cart_events"))
    balances_df = with_keyed_state(
        changes_df,
        carts.CART_LINE_KEY,
        ["seq"],
        carts.CartBalance(),
        time_to_live=MILLISECOND,
    )
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            replace(run, live=True, interval=SECOND).to_files, balances_df, "balances"
        )
        try:
            wait_until(Path(run.checkpoint, "commits", "0").exists)
            inbox.deliver("cart_events", [cart()])
            wait_until(lambda: len(read_balances()) == 3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert read_balances() == [(1, 1), (2, 2), (3, 1)]


def test_checkpoints_are_logged_with_their_input_position(spark, inbox, run):
    inbox.deliver("cart_events", [cart(quantity=9), cart()])
    inbox.deliver("cart_events", [cart()])
    log_df = alerts.checkpoint_progress_log(spark, inbox.path, run)
    entries = [
        row[1:]
        for row in collect_sorted_rows(
            log_df, "at", "checkpoint_id", "status", "input_rows", "last_position"
        )
    ]
    assert entries == [
        (0, "started", 2, 2),
        (0, "completed", 2, 2),
        (1, "started", 1, 3),
        (1, "completed", 1, 3),
    ]


def test_failed_and_crashed_checkpoints_are_logged_as_aborted(inbox, run):
    def fail_batch(batch_df, batch_id):
        raise OSError("disk full")

    inbox.deliver("cart_events", [cart()])
    log = ProgressLog(run, position="seq")
    stream_df = run.stream(inbox.path, "cart_events")
    with pytest.raises(StreamingQueryException):
        run.each_batch(stream_df, log.watch(fail_batch))
    # Simulate a process crash by deleting the first attempt's final log entry.
    next(Path(run.output, "progress").glob("*-aborted.json")).unlink()
    with pytest.raises(StreamingQueryException):
        run.each_batch(stream_df, log.watch(fail_batch))
    run.each_batch(stream_df, log.watch(lambda batch_df, batch_id: None))
    assert collect_sorted_rows(log.read(), "status", "error") == [
        ("aborted", None),
        ("aborted", "OSError('disk full')"),
        ("completed", None),
        *[("started", None)] * 3,
    ]
