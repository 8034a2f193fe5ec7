"""Check running aggregates, count triggers, sessions and time series against plain Python reference results."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import SECOND
from eventweir.operators import sessions as session_module
from eventweir.operators.running import (
    with_running_aggregates,
    compute_rolling_sums,
    with_previous,
)
from eventweir.operators.series import with_trailing_total
from eventweir.operators.sessions import sessionize
from eventweir.operators.tally import running_category_counts
from eventweir.operators.transforms import explode_range, union_feeds
from eventweir.operators.triggers import count_trigger, purging_count_trigger
from tests.feeds import at, sort_nulls_first, collect_sorted_rows

SCHEMA = "seq bigint, key string, second int, value int"

events = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "", None]),
        st.integers(-30, 30),
        st.none() | st.integers(-5, 5),
    ),
    min_size=40,
    max_size=120,
).map(lambda rows: [(seq, *row) for seq, row in enumerate(rows)])


def make_timestamped_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn(
        "ts", F.lit(at(0)) + F.make_dt_interval(secs="second")
    )


def group_by_key(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[row[1]].append(row)
    return list(groups.values())


@settings(max_examples=5)
@given(events, st.booleans())
def test_running_aggregates_accumulate_per_key(spark, rows, exclusive):
    expected = []
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            values = [100] * (row[1] == "hot") + [
                v for *_, v in group[: index + (not exclusive)] if v is not None
            ]
            expected.append(
                (row[0], sum(values) if values else None, min(values, default=None))
            )
    state_df = spark.createDataFrame(
        [("hot", 100, 100), ("absent", 1, 1)], "key string, sum bigint, low int"
    )
    measures = {"sum": M.total("value"), "low": M.minimum("value")}
    result = with_running_aggregates(
        make_timestamped_df(spark, rows),
        ["key"],
        ["ts", "seq"],
        measures,
        carried=state_df,
        exclusive=exclusive,
    )
    assert collect_sorted_rows(result, "seq", "sum", "low") == sort_nulls_first(
        expected
    )


@settings(max_examples=3)
@given(events)
def test_with_previous_preserves_nulls(spark, rows):
    expected = [
        (row[0], prev and prev[3])
        for group in group_by_key(rows)
        for prev, row in zip([None, *group], group)
    ]
    result = with_previous(
        make_timestamped_df(spark, rows), ["key"], ["ts", "seq"], ["value"]
    )
    assert collect_sorted_rows(result, "seq", "previous.value") == sort_nulls_first(
        expected
    )


@settings(max_examples=4)
@given(events)
def test_rolling_sum_entries_expire_exactly_at_window_duration(spark, rows):
    expected = []
    for group in group_by_key(rows):
        for index, row in enumerate(group):
            window_rows = [
                entry for entry in group[: index + 1] if row[2] - entry[2] < 7
            ]
            expected.append((row[0], len(window_rows), window_rows[0][0]))
    result = compute_rolling_sums(
        make_timestamped_df(spark, rows),
        ["key"],
        "ts",
        "seq",
        7 * SECOND,
        {"entries": F.lit(1)},
    )
    assert collect_sorted_rows(result, "seq", "entries", "oldest") == sort_nulls_first(
        expected
    )


@pytest.mark.parametrize("max_columns", [2, 16])
def test_category_counts_match_in_wide_and_long_format(spark, max_columns):
    rng = random.Random(0)
    rows = [
        (
            seq,
            rng.choice(["hot", "hot", None]),
            rng.choice("aaaabbc" + "de" * (seq > 150)),
        )
        for seq in range(300)
    ]
    counts = {"hot": Counter(a=2, z=5), None: Counter()}
    expected = []
    for seq, key, category in rows:
        counts[key][category] += 1
        expected.append(
            (
                seq,
                [
                    {"category": category, "occurrences": n}
                    for category, n in sorted(counts[key].items())
                ],
            )
        )
    state_df = spark.createDataFrame(
        [("hot", "a", 2), ("hot", "z", 5)],
        "key string, kind string, occurrences bigint",
    )
    df = spark.createDataFrame(rows, "seq int, key string, kind string")
    result = running_category_counts(
        df, ["key"], ["seq"], "kind", carried=state_df, max_columns=max_columns
    )
    assert collect_sorted_rows(result, "seq", "tally") == expected


def test_count_triggers_on_static_dataframe(spark):
    numbers_df = spark.range(1, 101)
    measures = {"sum": M.total("id")}
    cumulative_df = count_trigger(numbers_df, [], ["id"], 30, measures)
    assert collect_sorted_rows(cumulative_df, "firing", "events", "sum") == [
        (1, 30, 465),
        (2, 60, 1830),
        (3, 90, 4095),
    ]
    purged_df = purging_count_trigger(numbers_df, [], ["id"], 30, measures)
    assert collect_sorted_rows(purged_df) == [
        (1, 30, 465),
        (2, 30, 1365),
        (3, 30, 2265),
    ]


@settings(max_examples=6)
@given(events, st.integers(1, 4), st.integers(0, 120))
def test_sessions_merge_across_time_slices_and_calls(spark, rows, gap, split_index):
    expected = []
    for group in group_by_key(rows):
        sessions = []
        for _, key, second, _ in group:
            start, count = (
                sessions.pop()[1::2]
                if sessions and second - sessions[-1][2] <= gap
                else (second, 0)
            )
            sessions.append((key, start, second, count + 1))
        expected += sessions
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session_module, "CELLS_PER_SLICE", 4)
        args = ["key"], "ts", gap * SECOND, {"events": M.count()}
        prior_sessions_df = sessionize(
            make_timestamped_df(spark, rows[:split_index]), *args
        )
        result = sessionize(
            make_timestamped_df(spark, rows[split_index:]),
            *args,
            carried=prior_sessions_df,
        )
    assert collect_sorted_rows(result) == sort_nulls_first(expected)


def test_trailing_totals_span_time_slices(spark):
    seconds = random.Random(0).sample(range(-200, 200), 250)
    series_df = make_timestamped_df(
        spark, [(0, None, second, second % 7) for second in seconds]
    )
    expected = [
        (current, sum(prior % 7 for prior in seconds if 0 < current - prior <= 3))
        for current in sorted(seconds)
    ]
    assert (
        collect_sorted_rows(
            with_trailing_total(series_df, "ts", "value", 3 * SECOND, "before"),
            "second",
            "before",
        )
        == expected
    )


def test_explode_range_fully_expands_large_ranges(spark):
    bounds_df = spark.createDataFrame(
        [(None,), (-1,), (0,), (1,), (65_536,), (200_001,)], "last int"
    )
    totals_df = (
        explode_range(bounds_df, "n", F.col("last"))
        .groupBy("last")
        .agg(F.count("*"), F.sum("n"))
    )
    assert collect_sorted_rows(totals_df) == [
        (last, last, last * (last + 1) // 2) for last in (1, 65_536, 200_001)
    ]


def test_invalid_arguments_are_rejected(spark):
    df = make_timestamped_df(spark, [])
    with pytest.raises(TypeError, match="integer or a timestamp"):
        with_running_aggregates(df, [], ["key"], {"n": M.count()})
    with pytest.raises(ValueError, match="positive"):
        sessionize(df, [], "ts", timedelta(0), {})
    with pytest.raises(ValueError, match="positive"):
        count_trigger(df, [], ["seq"], 0, {})
    with pytest.raises(ValueError, match="different schemas"):
        union_feeds(
            {"one": df, "other": df.withColumn("value", F.col("value").cast("long"))}
        )
