"""Small cases whose results can be checked by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventweir.functions.hashing import string_hash
from eventweir.jobs.game import registrations
from eventweir.jobs.numbers import arithmetic
from eventweir.jobs.shop import alerts, carts, correlation, traffic, users
from eventweir.schemas import CART_ADD, CART_REMOVE, PLAYER_ONLINE, PLAYER_REGISTERED
from tests.feeds import at, cart, collect_sorted_rows, view

# Player nickname -> (registration time, online time), in seconds.
SIGN_UPS = {
    "bob": (2, 2),
    "sam": (3, 4),
    "rob": (4, 10),
    "alice": (4, 10),
    "mary": (6, 6),
    "carl": (8, 10),
}


@pytest.fixture
def sign_ups(inbox) -> str:
    events = [
        {"event_type": event_type, "nickname": name, "ts": at(second)}
        for name, seconds in SIGN_UPS.items()
        for event_type, second in zip((PLAYER_REGISTERED, PLAYER_ONLINE), seconds)
    ]
    inbox.deliver("server_events", sorted(events, key=lambda event: event["ts"]))
    return inbox.path


@pytest.fixture
def one_to_hundred(inbox) -> str:
    inbox.deliver("number_feed", [{"n": n} for n in range(1, 101)])
    return inbox.path


def test_tumbling_window_count_is_zero_with_only_non_registration_events(
    spark, sign_ups
):
    rows = collect_sorted_rows(registrations.registrations_tumbling(spark, sign_ups))
    assert rows == [(0, 3, 1), (3, 6, 3), (6, 9, 2), (9, 12, 0)]


def test_keyed_windows_omit_absent_event_types(spark, sign_ups):
    rows = collect_sorted_rows(
        registrations.event_type_tumbling_counts(spark, sign_ups)
    )
    assert [row[3] for row in rows if row[0] == PLAYER_REGISTERED] == [1, 3, 2]
    assert [row[3] for row in rows if row[0] == PLAYER_ONLINE] == [1, 1, 1, 3]


def test_sliding_windows(spark, sign_ups):
    rows = collect_sorted_rows(
        registrations.registrations_sliding(spark, sign_ups),
        "window_start",
        "registrations",
    )
    assert rows == list(enumerate([1, 2, 4, 3, 3, 1, 2, 1, 1, 0, 0]))


def test_events_exactly_one_gap_apart_share_a_session(spark, sign_ups):
    rows = collect_sorted_rows(registrations.registrations_sessions(spark, sign_ups))
    assert rows == [(2, 5, 6, 4), (6, 7, 2, 1), (8, 9, 1, 1), (10, 11, 3, 0)]


def test_global_window_fires_once_for_twelve_events(spark, sign_ups):
    assert collect_sorted_rows(
        registrations.registrations_every_ten_events(spark, sign_ups)
    ) == [(1, 10, 6)]


def test_busiest_windows(spark, sign_ups):
    assert collect_sorted_rows(
        registrations.busiest_registration_window(spark, sign_ups)
    ) == [(3, 5, 3)]
    assert collect_sorted_rows(
        registrations.busiest_registration_window(spark, sign_ups, places=2)
    ) == [(2, 4, 2), (3, 5, 3)]


def test_fizzbuzz(spark, one_to_hundred):
    assert collect_sorted_rows(
        arithmetic.fizzbuzz_file_sink(spark, one_to_hundred)
    ) == [(n, 1) for n in (15, 30, 45, 60, 75, 90)]
    numbers_df = spark.createDataFrame([(None,), (-5,), (0,), (7,), (9,)], "n int")
    labels = collect_sorted_rows(
        numbers_df.withColumn("label", arithmetic.fizzbuzz_label(F.col("n")))
    )
    assert labels == [
        (None, None),
        (-5, "buzz"),
        (0, "fizzbuzz"),
        (7, "7"),
        (9, "fizz"),
    ]


def test_range_excludes_upper_bound(spark, one_to_hundred):
    assert arithmetic.numbers_range_expand(spark, one_to_hundred).count() == 4950


def test_running_sums_by_parity(spark, one_to_hundred):
    sums = [
        row[3]
        for row in collect_sorted_rows(
            arithmetic.parity_running_sum(spark, one_to_hundred)
        )
    ]
    assert (sums[0:8:2], sums[1:8:2], sums[-2:]) == (
        [1, 4, 9, 16],
        [2, 6, 12, 20],
        [2500, 2550],
    )


def test_count_triggers_do_not_fire_for_remainder_below_threshold(spark, inbox):
    inbox.deliver("cart_events", [cart(0)] * 10 + [cart(5)] * 12 + [cart(10)] * 4)
    accumulating_rows = collect_sorted_rows(
        traffic.cart_count_trigger(spark, inbox.path), "window_start", "events"
    )
    assert accumulating_rows == [(0, 5), (0, 10), (5, 5), (5, 10)]
    purging_rows = collect_sorted_rows(
        traffic.cart_purging_trigger(spark, inbox.path),
        "first_seq",
        "last_seq",
        "events",
    )
    assert purging_rows == [(1, 5, 5), (6, 10, 5), (11, 15, 5), (16, 20, 5)]


def test_one_record_per_unit(spark, inbox):
    inbox.deliver(
        "cart_events",
        [cart(quantity=2), cart(sku="phone"), cart(sku="hat", quantity=0)],
    )
    assert collect_sorted_rows(carts.purchased_units(spark, inbox.path), "sku") == [
        ("boots",),
        ("boots",),
        ("phone",),
    ]


def test_alerts_only_on_cart_additions_above_threshold(spark, inbox):
    inbox.deliver(
        "cart_events",
        [cart(quantity=2), cart(quantity=3), cart(quantity=9, event_type=CART_REMOVE)],
    )
    message = "User ann attempting to purchase 3 items of boots when threshold is 2"
    assert collect_sorted_rows(
        alerts.quantity_alerts(spark, inbox.path), "message"
    ) == [(message,)]


def test_threshold_defaults_to_zero_before_first_update(spark, inbox):
    threshold_updates = enumerate([2, 0, 4, 5, 6, 3], start=1)
    inbox.deliver(
        "thresholds",
        [
            {"valid_from": at(second), "threshold": value}
            for second, value in threshold_updates
        ],
    )
    inbox.deliver(
        "cart_events", [cart(second + 0.5, quantity=4) for second in range(7)]
    )
    rows = collect_sorted_rows(
        alerts.changing_threshold_alerts(spark, inbox.path), "seq", "threshold"
    )
    assert rows == [(1, 0), (2, 2), (3, 0), (7, 3)]


def test_running_type_counts_omit_unseen_event_types(spark, inbox):
    inbox.deliver("cart_events", [cart(), cart(event_type=CART_REMOVE), cart()])
    counts = [
        row[2]
        for row in collect_sorted_rows(
            users.user_running_type_counts(spark, inbox.path)
        )
    ]
    assert counts == [
        f"{CART_ADD}=1",
        f"{CART_ADD}=1, {CART_REMOVE}=1",
        f"{CART_ADD}=2, {CART_REMOVE}=1",
    ]


def test_user_history_resets_after_eleven_entries(spark, inbox):
    inbox.deliver("cart_events", [cart()] * 13)
    sizes = [
        row[2]
        for row in collect_sorted_rows(
            users.user_history_clear_and_expire(spark, inbox.path)
        )
    ]
    assert sizes == [*range(1, 12), 1, 2]


def test_running_cart_event_percentage(spark, inbox):
    inbox.deliver("cart_events", [cart(0)])
    inbox.deliver("catalog_events", [view(0), view(1), view(2)])
    percentages = [
        row[4]
        for row in collect_sorted_rows(
            correlation.cart_view_running_ratio(spark, inbox.path)
        )
    ]
    assert percentages == [100, 50, 100 / 3, 25]


def test_string_hash_matches_java_hashcode(spark):
    names_df = spark.createDataFrame(
        [("Alice",), ("Bob",), ("polygenelubricants",)], "name string"
    )
    assert collect_sorted_rows(names_df.select(string_hash("name").alias("hash"))) == [
        (-(2**31),),
        (66965,),
        (63350368,),
    ]
