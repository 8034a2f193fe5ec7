"""Tests that user-defined logic gives the same results in batch and streaming, regardless of partitioning."""

from __future__ import annotations

import random
import statistics
from collections import namedtuple
from contextlib import nullcontext
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from eventweir.custom import aggregates
from eventweir.custom.aggregates import aggregate_with
from eventweir.custom.keyed import (
    AssociativeReduce,
    ColumnProcessor,
    KeyedProcessor,
    RollingReduce,
    SplittableProcessor,
    process_keyed,
)
from eventweir.custom.rows import map_rows
from eventweir.custom.windows import apply_to_windows, make_window_transform
from eventweir.functions import measures as M
from eventweir.functions.time import HOUR
from eventweir.jobs.numbers import arithmetic
from eventweir.jobs.shop import carts, traffic, users
from eventweir.jobs.shop.correlation import ViewsSinceCartEvent
from eventweir.jobs.shop.feeds import cart_validation_routes
from eventweir.sinks.fanout import read_route
from eventweir.sources.tables import read_table
from eventweir.streaming.custom import stream_keyed, stream_windows
from eventweir.streaming.state_store import with_keyed_state
from tests.compare import assert_same_table
from tests.feeds import at, cart, collect_sorted_rows

Event = namedtuple("Event", "seq user_id at_us change feed_no product_id")


class RowPairEmitter(KeyedProcessor):
    """Emits each pair of rows once it is complete. It defines no summary, so a key is never split across tasks."""

    state_schema = "held bigint"
    output_schema = "user_id string, seq bigint"

    def step(self, key, state, row, emit):
        if state is None:
            return (row.seq,)
        emit((*key, state[0]))
        emit((*key, row.seq))
        return None


class UnitsPerProduct(SplittableProcessor):
    """Emits the running total for each row's SKU, using map state that it mutates in place."""

    state_schema = "units map<string, bigint>"
    output_schema = "seq bigint, units bigint"

    def step(self, key, state, row, emit):
        (units_by_sku,) = state = self.advance(key, state, {row.sku: row.quantity})
        emit((row.seq, units_by_sku[row.sku]))
        return state

    def summarize(self, key, rows):
        return reduce(
            lambda state, row: self.advance(key, state, {row.sku: row.quantity}),
            rows,
            None,
        )[0]

    def advance(self, key, state, summary):
        (units_by_sku,) = state or ({},)
        for sku, quantity in summary.items():
            units_by_sku[sku] = units_by_sku.get(sku, 0) + quantity
        return (units_by_sku,)


@pytest.mark.parametrize(
    "logic",
    [
        carts.CartBalance(),
        ViewsSinceCartEvent(),
        users.ExpiringHistory(1, timedelta(microseconds=3)),
        users.ExpiringHistory(3, timedelta(microseconds=6)),
    ],
    ids=lambda logic: type(logic).__name__,
)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 4),
            st.integers(-9, 9),
            st.integers(0, 1),
            st.none() | st.text(),
        ),
        min_size=12,
    ),
    st.integers(0, 11),
)
def test_advancing_state_by_summary_matches_row_by_row_processing(
    logic, samples, split_index
):
    def apply_rows(state, rows):
        return reduce(
            lambda state, row: logic.step(("key",), state, row, lambda output: None),
            rows,
            state,
        )

    timestamps = accumulate(gap for gap, *_ in samples)
    rows = [
        Event(seq, "key", ts, *fields)
        for seq, (ts, (_, *fields)) in enumerate(zip(timestamps, samples))
    ]
    state = apply_rows(None, rows[:split_index])
    assert logic.advance(
        ("key",), state, logic.summarize(("key",), iter(rows[split_index:]))
    ) == apply_rows(state, rows[split_index:])


def test_map_rows_preserves_values_of_every_type(spark):
    schema = "a bigint, b string, c timestamp, d array<int>, e struct<x: double>, f binary, g date, h decimal(9, 2)"
    rows = [
        (
            2**63 - 1,
            "\U0001f600",
            at(-0.000001),
            [1, None],
            (0.5,),
            b"\xff",
            date(1, 1, 1),
            Decimal("1.25"),
        ),
        (-1, "", at(0), [], (None,), b"", date(2025, 3, 3), Decimal(0)),
    ]
    for input_rows in (rows, [*rows, (None,) * 8]):
        input_df = spark.createDataFrame(input_rows, schema).coalesce(1)
        assert collect_sorted_rows(
            map_rows(input_df, tuple, schema)
        ) == collect_sorted_rows(input_df)


@pytest.mark.parametrize("fails", [False, True])
def test_map_rows_runs_setup_and_teardown_once_per_task(spark, tmp_path, fails):
    def setup():
        log = (tmp_path / str(TaskContext.get().taskAttemptId())).open("a")
        log.write("setup ")
        return log

    def teardown(log):
        log.write("teardown")
        log.close()

    numbers_df = spark.range(30_000, numPartitions=1 if fails else 2)
    result_df = map_rows(
        numbers_df,
        lambda row, log: (1 // (not fails),),
        "one int",
        setup=setup,
        teardown=teardown,
    )
    if fails:
        with pytest.raises(PythonException, match="ZeroDivisionError"):
            result_df.count()
    else:
        assert result_df.count() == 30_000
    assert [log.read_text() for log in tmp_path.iterdir()] == ["setup teardown"] * 2


@pytest.mark.parametrize(
    "transform",
    [
        arithmetic.describe_evens,
        lambda numbers_df: arithmetic.scale_numbers(numbers_df, 10),
        arithmetic.numbers_below,
    ],
    ids=["arithmetic", "mapping", "expansion"],
)
def test_row_transforms_match_in_batch_and_streaming(spark, odd_tables, run, transform):
    streamed_df = run.to_files(transform(run.stream(odd_tables, "number_feed")), "rows")
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(
        transform(read_table(spark, odd_tables, "number_feed"))
    )


@pytest.mark.parametrize(
    "rule",
    [
        lambda row: "side" if row.user_id == "alice" else "main",
        "IF(user_id = 'alice', 'side', 'main')",
    ],
    ids=["function", "expression"],
)
def test_custom_rule_routes_rows_to_named_outputs(spark, inbox, run, rule):
    inbox.deliver(
        "cart_events", [cart(user="alice"), cart(user="bob"), cart(user=None)]
    )
    cart_validation_routes(spark, inbox.path, run, rule=rule)
    assert collect_sorted_rows(read_route(run, "side"), "seq", "user_id", "ts") == [
        (1, "alice", 0)
    ]
    assert collect_sorted_rows(read_route(run, "main"), "user_id") == [
        (None,),
        ("bob",),
    ]


def test_non_splittable_processor_matches_in_batch_and_streaming(spark, inbox, run):
    for user_ids in (["ann", None, "ann", "ann"], ["bo", None], ["ann", None]):
        inbox.deliver("cart_events", [cart(user=user_id) for user_id in user_ids])
        streamed_df = stream_keyed(
            run.stream(inbox.path, "cart_events"),
            run,
            ["user_id"],
            ["seq"],
            RowPairEmitter(),
        )
    batch_df = process_keyed(
        read_table(spark, inbox.path, "cart_events"),
        ["user_id"],
        ["seq"],
        RowPairEmitter(),
    )
    expected = [(None, 2), (None, 6), ("ann", 1), ("ann", 3), ("ann", 4), ("ann", 7)]
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(batch_df) == expected


@pytest.mark.parametrize(
    "logic",
    [RowPairEmitter(), UnitsPerProduct()],
    ids=lambda logic: type(logic).__name__,
)
def test_state_store_preserves_keyed_state_across_restarts(spark, inbox, run, logic):
    for first_seq, user_ids in (
        (9, ["ann", None, "ann", "ann"]),
        (19, ["bo", None, "ann"]),
    ):
        inbox.deliver(
            "cart_events",
            [
                cart(user=user_id, seq=first_seq - i)
                for i, user_id in enumerate(user_ids)
            ],
        )
        emitted_df = with_keyed_state(
            run.stream(inbox.path, "cart_events"), ["user_id"], ["seq"], logic
        )
        streamed_df = run.to_files(emitted_df, "emitted")
    batch_df = process_keyed(
        read_table(spark, inbox.path, "cart_events"), ["user_id"], ["seq"], logic
    )
    assert collect_sorted_rows(streamed_df) == collect_sorted_rows(batch_df)


def test_map_state_is_preserved_across_partitions_and_micro_batches(inbox, run):
    for _ in range(2):
        inbox.deliver("cart_events", [cart(sku="boots"), cart(sku="hat")] * 40)
        result_df = stream_keyed(
            run.stream(inbox.path, "cart_events"),
            run,
            ["user_id"],
            ["seq"],
            UnitsPerProduct(),
        )
    assert collect_sorted_rows(result_df) == [
        (seq, (seq + 1) // 2) for seq in range(1, 161)
    ]


def test_splittable_processor_matches_in_batch_and_streaming(spark, odd_tables):
    changes_df = carts.extract_cart_changes(
        read_table(spark, odd_tables, "cart_events")
    )
    batch_df = process_keyed(
        changes_df, carts.CART_LINE_KEY, ["seq"], carts.CartBalance()
    )
    assert collect_sorted_rows(batch_df) == collect_sorted_rows(
        carts.cart_running_balance(spark, odd_tables)
    )


def test_associative_reduce_supports_non_commutative_combiner_without_keys(spark):
    text = "".join(random.Random(0).choices("abcdef", k=200))
    letters_df = spark.createDataFrame(list(enumerate(text)), "seq int, text string")
    processor = AssociativeReduce(
        lambda left, right: (right.seq, left.text + right.text), letters_df.schema
    )
    assert collect_sorted_rows(
        process_keyed(letters_df, [], ["seq"], processor), "result.*"
    ) == list(enumerate(accumulate(text)))


def test_rolling_reduce_applies_non_associative_combiner_sequentially(spark):
    processor = RollingReduce(lambda acc, row: (acc.id // 2 + row.id,), "id bigint")
    expected = accumulate(range(200), lambda acc, x: acc // 2 + x)
    assert collect_sorted_rows(
        process_keyed(spark.range(200), [], ["id"], processor), "result.id"
    ) == [(n,) for n in expected]


def test_accumulators_stay_exact_across_flushes_and_merges(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "MAX_OPEN_ACCUMULATORS", 2)
    groups = {None: [2**31 - 1] * 9, "": [1, 2, 4], "wide": [-(2**31), 2**31 - 1, 0, 7]}
    rows = [
        (key, quantity) for key, quantities in groups.items() for quantity in quantities
    ]
    input_df = spark.createDataFrame(
        random.Random(0).sample(rows, len(rows)), "key string, quantity int"
    ).coalesce(2)
    assert collect_sorted_rows(
        aggregate_with(input_df, ["key"], traffic.QuantityStats())
    ) == [
        (
            key,
            len(values),
            sum(values),
            statistics.mean(values),
            statistics.pvariance(values),
        )
        for key, values in groups.items()
    ]


def test_python_window_transform_matches_distributed_implementation(
    spark, odd_tables, run
):
    def summarize(key, bounds, rows):
        rows = list(rows)
        assert len(key) == 1 and bounds[0] <= rows[0].ts <= rows[-1].ts < bounds[1]
        quantities = [row.quantity for row in rows if row.quantity is not None]
        gaps_us = [
            (current.ts - previous.ts) // timedelta(microseconds=1)
            for previous, current in pairwise(rows)
        ]
        yield len(rows), statistics.median(quantities) if quantities else None, max(
            gaps_us, default=None
        )

    python_transform = make_window_transform(
        summarize, "events bigint, median double, pause bigint", order=["ts"]
    )
    batch_df = read_table(spark, odd_tables, "cart_events")
    stream_df = run.stream(odd_tables, "cart_events")
    expected = collect_sorted_rows(
        apply_to_windows(
            batch_df, ["user_id"], "ts", HOUR, traffic.median_and_longest_pause
        )
    )
    assert (
        collect_sorted_rows(
            apply_to_windows(batch_df, ["user_id"], "ts", HOUR, python_transform)
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            stream_windows(
                stream_df, run, ["user_id"], "ts", HOUR, python_transform, disorder=None
            )
        )
        == expected
    )


def test_python_and_column_implementations_of_jobs_match(spark, odd_tables):
    job = users.user_largest_add_so_far
    assert collect_sorted_rows(
        job(spark, odd_tables, combiner=users.larger_addition)
    ) == collect_sorted_rows(job(spark, odd_tables))
    python_stats_df = traffic.window_quantity_stats(
        spark, odd_tables, aggregate=traffic.QuantityStats()
    )
    assert_same_table(
        python_stats_df.toArrow(),
        traffic.window_quantity_stats(spark, odd_tables).toArrow(),
    )


def test_column_processor_runs_in_batch_without_python_udfs(spark, odd_tables):
    changes_df = carts.extract_cart_changes(
        read_table(spark, odd_tables, "cart_events")
    )
    batch_df = process_keyed(
        changes_df, carts.CART_LINE_KEY, ["seq"], carts.build_cart_balance_processor()
    )
    assert "Arrow" not in batch_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(batch_df) == collect_sorted_rows(
        carts.cart_running_balance(spark, odd_tables, logic=carts.CartBalance())
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_stages_chain_across_partitions_from_initial_state(spark, keys):
    rng = random.Random(3)
    initial_states = {None: (5, -2, 9), "rare": (1, 1, 0), "absent": (7, 7, 7)}
    key_values = rng.choices([None, "", "rare", "new"], [30, 30, 1, 1], k=400)
    rows = [
        (seq, key_value if keys else None, rng.randrange(-9, 10))
        for seq, key_value in enumerate(key_values)
    ]
    expected, states = [], dict(initial_states)
    for seq, key, change in rows:
        level, min_level, max_rise = states.get(key, (None, None, None))
        expected.append((seq, level, min_level, max_rise))
        level = (level or 0) + change
        min_level = level if min_level is None else min(min_level, level)
        states[key] = level, min_level, max(max_rise or 0, level - min_level)

    new_level = F.expr("coalesce(level, 0) + change")
    stages = (
        {"level": M.total("change")},
        {"low": M.minimum(new_level)},
        {"rise": M.maximum(new_level - F.least("low", new_level))},
    )
    state_rows = [
        (key, *state) for key, state in initial_states.items() if keys or key is None
    ]
    initial_state_df = spark.createDataFrame(
        state_rows, "key string, level bigint, low bigint, rise bigint"
    )
    input_df = spark.createDataFrame(rows, "seq int, key string, change int")
    result_df = ColumnProcessor(stages, lambda df: df).with_state(
        input_df, keys, ["seq"], initial_state_df
    )
    assert result_df.columns == [*input_df.columns, "level", "low", "rise"]
    assert collect_sorted_rows(result_df, "seq", "level", "low", "rise") == expected


def test_later_stage_can_overwrite_earlier_stage_column(spark):
    processor = ColumnProcessor(
        [{"n": M.count()}, {"n": M.total("n")}], lambda df: df.filter("id > 1")
    )
    assert collect_sorted_rows(
        process_keyed(spark.range(200), [], ["id"], processor)
    ) == [(n, sum(range(n))) for n in range(2, 200)]


@pytest.mark.parametrize("failing_id", [None, 7])
def test_keyed_processor_runs_setup_and_teardown_once_per_task(
    spark, tmp_path, failing_id
):
    class LifecycleLoggingProcessor(KeyedProcessor):
        state_schema = output_schema = "id bigint"

        def setup(self):
            self.log = open(tmp_path / str(TaskContext.get().taskAttemptId()), "x")

        def teardown(self):
            self.log.write("closed")
            self.log.close()

        def step(self, key, state, row, emit):
            if row.id == failing_id or self.log.closed:
                raise OSError("lost")

    with pytest.raises(PythonException, match="lost") if failing_id else nullcontext():
        process_keyed(
            spark.range(100).selectExpr("id % 50 AS key", "id"),
            ["key"],
            ["id"],
            LifecycleLoggingProcessor(),
        ).collect()
    assert {log.read_text() for log in tmp_path.iterdir()} == {"closed"}
