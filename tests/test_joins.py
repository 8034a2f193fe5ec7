"""Test keyed temporal joins on batch DataFrames against nested-loop references, and directly on streams."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventweir.functions.time import SECOND
from eventweir.operators.joins import (
    Interval,
    as_of_join,
    flag_follow_ups,
    build_follow_up_buckets,
    interval_join,
    window_join,
)
from eventweir.operators.versions import with_effective_version
from tests.feeds import at, cart, sort_nulls_first, collect_sorted_rows, view


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate (id, key, second) rows, a third of which share the same key and timestamp."""
    rng = random.Random(seed)
    random_rows = [
        (rng.choice(["hot", "", "cold", None]), rng.choice([None, *range(-12, 12)]))
        for _ in range(100)
    ]
    return [
        (row_id, *row) for row_id, row in enumerate(random_rows + [("hot", seed)] * 50)
    ]


LEFT = make_skewed_rows(3)
RIGHT = make_skewed_rows(1)
MATCHING_PAIRS = [
    (left, right)
    for left in LEFT
    for right in RIGHT
    if left[1] == right[1] and None not in (*left, *right)
]


@pytest.fixture(scope="module")
def sides(spark):
    def create_df(rows, side):
        timestamped_rows = [
            (row_id, key, None if second is None else at(second))
            for row_id, key, second in rows
        ]
        return spark.createDataFrame(
            timestamped_rows, f"{side}_id int, key string, {side}_ts timestamp"
        ).cache()

    return create_df(LEFT, "left"), create_df(RIGHT, "right")


@pytest.mark.parametrize(
    ("lower", "upper", "include_lower", "include_upper"),
    [
        (-5, 1, True, True),
        (-2, 2, False, False),
        (1, 4, True, False),
        (-4, -2, False, True),
        (0, 0, True, True),
    ],
)
def test_interval_bounds_apply_to_right_minus_left(
    sides, lower, upper, include_lower, include_upper
):
    offsets = range(lower + (not include_lower), upper + include_upper)
    expected = [
        (left[0], right[0])
        for left, right in MATCHING_PAIRS
        if right[2] - left[2] in offsets
    ]
    interval = Interval(lower * SECOND, upper * SECOND, include_lower, include_upper)
    assert (
        collect_sorted_rows(
            interval_join(*sides, ["key"], "left_ts", "right_ts", interval),
            "left_id",
            "right_id",
        )
        == expected
    )


def test_interval_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="lower bound"):
        Interval(SECOND, -SECOND)


def test_window_join_returns_all_pairs_in_skewed_window(sides):
    left_df, right_df = (df.toDF(df.columns[0], "key", "ts") for df in sides)
    expected = [
        (left[0], right[0])
        for left, right in MATCHING_PAIRS
        if left[2] // 5 == right[2] // 5
    ]
    assert (
        collect_sorted_rows(
            window_join(left_df, right_df, ["key"], "ts", 5 * SECOND),
            "left_id",
            "right_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("tolerance", "strict"), [(None, False), (2, False), (3, True)]
)
def test_as_of_join_returns_latest_match(sides, tolerance, strict):
    latest_matches = {left[0]: None for left in LEFT}
    for left, right in sorted(
        MATCHING_PAIRS, key=lambda pair: (pair[1][2], pair[1][0])
    ):
        if strict <= left[2] - right[2] <= (tolerance or 100):
            latest_matches[left[0]] = right[0]
    options = {"tolerance": tolerance and tolerance * SECOND, "strict": strict}
    result = as_of_join(*sides, ["key"], "left_ts", "right_ts", **options)
    assert collect_sorted_rows(result, "left_id", "right_id") == sort_nulls_first(
        latest_matches.items()
    )


def test_follow_up_window_includes_both_bounds(sides):
    left_df, right_df = sides
    ids_with_follow_up = {
        left[0] for left, right in MATCHING_PAIRS if 0 <= right[2] - left[2] <= 2
    }
    buckets_df = build_follow_up_buckets(right_df, ["key"], "right_ts", 2 * SECOND)
    result = flag_follow_ups(
        left_df, buckets_df, ["key"], "left_ts", 2 * SECOND, "followed"
    )
    assert collect_sorted_rows(result, "left_id", "followed") == [
        (row[0], row[0] in ids_with_follow_up) for row in LEFT
    ]


@pytest.mark.parametrize("max_broadcast", [3, 4])
def test_versions_are_broadcast_only_within_threshold(spark, sides, max_broadcast):
    start_times = [-9, -1, 3, 4]
    versions_df = spark.createDataFrame(
        [(at(start), start) for start in start_times], "valid_from timestamp, rule int"
    )
    result = with_effective_version(
        sides[0], "left_ts", versions_df, max_broadcast=max_broadcast
    )
    expected = [
        (
            row_id,
            max(
                (
                    start
                    for start in start_times
                    if second is not None and start <= second
                ),
                default=None,
            ),
        )
        for row_id, _, second in LEFT
    ]
    assert collect_sorted_rows(result, "left_id", "rule") == expected
    assert ("Broadcast" in result._jdf.queryExecution().executedPlan().toString()) == (
        max_broadcast == 4
    )


def test_window_join_supports_streams(inbox, run):
    def run_join():
        carts_df, views_df = (
            run.stream(inbox.path, feed).select(
                "user_id", "ingest_ts", F.col("ts").alias(feed)
            )
            for feed in ("cart_events", "catalog_events")
        )
        return run.to_files(
            window_join(
                carts_df,
                views_df,
                ["user_id"],
                "ingest_ts",
                5 * SECOND,
                disorder=SECOND,
            ),
            "pairs",
        )

    for cart_second, view_second in ((1, 2), (4, 5)):
        inbox.deliver("cart_events", [cart(cart_second)])
        inbox.deliver("catalog_events", [view(view_second)])
        pairs_df = run_join()
    assert collect_sorted_rows(pairs_df, "cart_events", "catalog_events") == [
        (1, 2),
        (4, 2),
    ]


def test_interval_join_supports_streams_and_evicts_state(spark, inbox, run):
    inbox.deliver("cart_events", [cart(10), cart(100)])
    inbox.deliver(
        "catalog_events", [view(second) for second in (8, 9, 10, 11, 12, 103)]
    )
    carts_df = run.stream(inbox.path, "cart_events").selectExpr(
        "user_id", "ts AS cart_ts"
    )
    views_df = run.stream(inbox.path, "catalog_events").selectExpr(
        "user_id", "ts AS view_ts"
    )
    interval = Interval(
        -2 * SECOND, 2 * SECOND, include_lower=False, include_upper=False
    )
    joined_df = interval_join(
        carts_df, views_df, ["user_id"], "cart_ts", "view_ts", interval, disorder=SECOND
    )
    pairs_df = run.to_files(joined_df, "pairs")
    assert collect_sorted_rows(pairs_df, "view_ts") == [(9,), (10,), (11,)]
    assert collect_sorted_rows(
        spark.read.load(run.checkpoint, format="statestore", joinSide="right"),
        "value.view_ts",
    ) == [(103,)]
