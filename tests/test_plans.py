"""Check that hot keys are split across partitions and that physical plans have no scalability bottlenecks."""

from __future__ import annotations

import bisect
import random
import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from eventweir import folders
from eventweir.custom.keyed import ColumnProcessor
from eventweir.functions import measures as M
from eventweir.jobs.catalog import JOBS, is_resumable
from eventweir.operators.running import with_running_aggregates
from eventweir.operators.transforms import explode_range
from eventweir.plans.pieces import SPLIT_COLUMN, plan_hot_key_splits
from eventweir.plans.salting import SaltingPlan
from eventweir.plans.search import with_boundary_rank
from tests.exchanges import exchange_metrics
from tests.feeds import cart, collect_sorted_rows

ROW_COUNT = 90_000
CUSTOM_LOGIC_JOBS = ("custom_row_mapping", "numbers_range_expand")
TABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if not is_resumable(job) and not name.endswith("_resumed")
]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame where a third of the rows share a key and timestamp, and ``seq`` is unevenly spaced."""
    return spark.range(ROW_COUNT).selectExpr(
        "IF(id % 3 = 0, NULL, string(id % 5000)) AS key",
        "timestamp_seconds(IF(id % 3 = 0, 0, id)) AS ts",
        "id * id * id AS seq",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_splits_are_balanced(skewed, keys):
    split_plan = plan_hot_key_splits(skewed, keys, ["ts", "seq"])
    max_rows = (
        split_plan.assign(skewed)
        .groupBy(*keys, SPLIT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < ROW_COUNT / 12
    assert len(split_plan.cuts) <= 64


def test_only_hot_keys_are_split(skewed):
    split_plan = plan_hot_key_splits(skewed, ["key"], ["seq"])
    assert collect_sorted_rows(
        skewed.filter(split_plan.is_split()).select("key").distinct()
    ) == [(None,)]
    unskewed_df = with_running_aggregates(
        skewed.dropna(), ["key"], ["seq"], {"n": M.count()}
    )
    assert get_executed_plan(unskewed_df).count("Exchange") == 1


def test_global_running_total_is_evenly_partitioned(skewed):
    counts_df = with_running_aggregates(skewed, [], ["seq"], {"n": M.count()})
    assert "SinglePartition" not in get_executed_plan(counts_df)
    assert (
        counts_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 5
    )
    assert counts_df.filter("(n - 1) * (n - 1) * (n - 1) != seq").count() == 0


@pytest.mark.parametrize("has_hot_key", [False, True])
def test_column_processor_stages_share_one_shuffle(spark, skewed, has_hot_key):
    df, hot_row_count = (
        (skewed, ROW_COUNT // 3) if has_hot_key else (skewed.dropna(), 0)
    )
    processor = ColumnProcessor(
        [{"n": M.count()}, {"total": M.total("n")}], lambda aggregated_df: aggregated_df
    )
    result = processor.with_state(
        df,
        ["key"],
        ["seq"],
        carried=spark.sql("SELECT '1' AS key, 3L AS n, 3L AS total"),
    )
    # Only hot-key rows are shuffled a second time, to compute the initial state of each split.
    min_shuffled_rows = len(result.collect()) + hot_row_count
    assert (
        min_shuffled_rows
        <= sum(exchange_metrics(result, "shuffleRecordsWritten"))
        < 1.01 * min_shuffled_rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 2, nullif(id % 100, 50), id % 3) AS key", "id"
    )
    lookup_df = spark.range(2, 120).selectExpr("id DIV 2 AS key", "id AS value")
    salting = SaltingPlan.plan(["key"], df)
    assert len(salting.hot_left) >= 2 and max(salting.hot_left.values()) > 8
    assert collect_sorted_rows(salting.join(df, lookup_df, how)) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )


def test_hot_keys_are_salted_by_size_on_their_larger_side(spark):
    left = spark.range(ROW_COUNT).selectExpr(
        "IF(id % 2 = 0, -1, IF(id % 10 = 1, -2, id)) AS key", "id"
    )
    right = spark.range(-2, ROW_COUNT).selectExpr(
        "IF(id % 2 = 0 AND id >= 0, 3, id) AS key", "id AS other"
    )
    salting = SaltingPlan.plan(["key"], left, right)
    min_salts, max_salts = sorted(salting.hot_left.values())
    assert 1 < min_salts < max_salts and len(salting.hot_right) == 1
    joined_df = salting.join(left, right)
    assert joined_df.select(F.count("*"), F.sum("id"), F.sum("other")).first() == (
        left.join(right, "key")
        .select(F.count("*"), F.sum("id"), F.sum("other"))
        .first()
    )


def test_salting_distributes_small_key_that_dominates_join_output(spark):
    left, right = (
        spark.range(ROW_COUNT).selectExpr(
            "IF(id < 1500, 0, id) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    partition_sizes_df = (
        SaltingPlan.plan(["key"], left, right)
        .join(left, right)
        .groupBy(F.spark_partition_id())
        .count()
    )
    max_rows, total_rows = partition_sizes_df.select(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 1500**2 + ROW_COUNT - 1500 and max_rows < total_rows / 2


def test_hot_keys_match_after_type_widening(spark):
    int_df = spark.range(500).selectExpr("7 AS key", "id")
    bigint_df = spark.range(7, 8).selectExpr("id AS key", "1000 AS n")
    assert SaltingPlan.plan(["key"], int_df).join(int_df, bigint_df).count() == 500
    counts_df = with_running_aggregates(
        int_df, ["key"], ["id"], {"n": M.count()}, carried=bigint_df
    )
    assert collect_sorted_rows(counts_df, "n") == [(n,) for n in range(1001, 1501)]


def test_boundary_rank_matches_bisect_right(spark):
    rng = random.Random(0)
    values = [-(2**63), -1, 0, 5, 2**63 - 1]
    boundaries = sorted((rng.choice(values), rng.randrange(500)) for _ in range(1000))
    probes = [(rng.choice(values), rng.randrange(-1, 501)) for _ in range(200)]
    probes_df = spark.createDataFrame(probes, "a bigint, b bigint")
    ranked_df = with_boundary_rank(
        probes_df, "rank", [F.col("a"), F.col("b")], boundaries
    ).filter("rank >= 0")
    assert collect_sorted_rows(ranked_df) == sorted(
        (*probe, bisect.bisect_right(boundaries, probe)) for probe in probes
    )


@pytest.mark.parametrize("job", TABLE_JOBS)
def test_table_job_plans_avoid_unscalable_operators(
    spark, odd_tables, ahead, request, job
):
    plan = ahead(
        request.node,
        lambda job_name: get_executed_plan(JOBS[job_name](spark, odd_tables)),
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    assert ("MapInArrow" in plan) == (job in CUSTOM_LOGIC_JOBS)


def test_filters_and_projections_are_pushed_down(spark, small_tables):
    assert "ReadSchema: struct<ingest_ts:timestamp>" in get_executed_plan(
        JOBS["cart_traffic_spikes"](spark, small_tables)
    )
    assert "EqualTo(event_type,PlayerOnline)" in get_executed_plan(
        JOBS["player_retention"](spark, small_tables)
    )


def test_cluster_requires_shared_dir_config():
    def make_fake_session(shared_dir: str | None):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={folders.SHARED_DIR_CONF: shared_dir}, sparkContext=sc
        )

    assert folders.make_unique_path(
        make_fake_session("hdfs:///shared/"), "run"
    ).startswith("hdfs:///shared/run-")
    with pytest.raises(ValueError, match=folders.SHARED_DIR_CONF):
        folders.get_shared_dir(make_fake_session(None))


def test_explode_range_distributes_single_large_range_across_partitions(spark):
    numbers_df = explode_range(
        spark.range(1, numPartitions=1), "n", F.col("id") + 5_000_000
    )
    assert (
        numbers_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5_000_000 / 7
    )


def test_only_hot_users_are_spread_across_partitions(spark, inbox, run):
    for _ in range(2):
        inbox.deliver(
            "cart_events",
            [cart(user=user) for user in ("guest_checkout", None, "a", "b")] * 1500,
        )
    partitioned_df = JOBS["cart_stream_skew_spread"](
        spark, inbox.path, replace(run, files_per_batch=1)
    )
    regular_users_df = (
        partitioned_df.filter("home_no IS NOT NULL")
        .groupBy("user_id", "home_no", "partition_no")
        .count()
    )
    assert collect_sorted_rows(regular_users_df) == [
        ("a", 1, 1, 3000),
        ("b", 2, 2, 3000),
    ]
    hot_row_counts = collect_sorted_rows(
        partitioned_df.filter("home_no IS NULL").groupBy("partition_no").count()
    )
    assert [
        partition_no
        for partition_no, count in hot_row_counts
        if abs(count - 500) <= 100
    ] == list(range(12))
    assert (
        partitioned_df.select("partition_no", F.input_file_name()).distinct().count()
        == 24
    )
