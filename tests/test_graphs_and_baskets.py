"""Tests for graph and market basket operators on skewed or hard-to-partition inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from eventweir.operators import baskets, components, page_rank
from eventweir.plans.lineage import materialize
from tests.feeds import sort_nulls_first, collect_sorted_rows


def test_connected_components_with_chain_and_star_split_across_tasks(
    spark, monkeypatch
):
    chain_edges = [(node, node + 1) for node in range(299)]
    star_edges = [(700, node) for node in range(400, 701)]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges + star_edges, "source int, target int"
    )
    nodes_df = spark.createDataFrame(
        [(node,) for node in (*range(300), *range(400, 701), 999, 999)], "node int"
    )
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        rows = collect_sorted_rows(components.connected_components(nodes_df, edges_df))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows == [
        *((n, 0, 300) for n in range(300)),
        *((n, 400, 301) for n in range(400, 701)),
        (999, 999, 1),
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_page_rank_redistributes_dangling_node_scores(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(page_rank, "MAX_BROADCAST_SCORES", max_broadcast)
    weights = {
        0: {target: target for target in range(1, 30)},
        1: {0: 1, 2: 3},
        2: {2: 1},
    }
    scores = [1 / 40] * 40
    for _ in range(6):
        contributions = [0.0] * 40
        for source, score in enumerate(scores):
            out_weights = weights.get(source, dict.fromkeys(range(40), 1))
            for target, weight in out_weights.items():
                contributions[target] += score * weight / sum(out_weights.values())
        scores = [0.3 / 40 + 0.7 * contribution for contribution in contributions]
    edges = [
        (source, target, weight)
        for source in weights
        for target, weight in weights[source].items()
    ]
    edges_df = spark.createDataFrame(edges, "source bigint, target bigint, weight int")
    result = page_rank.page_rank(
        spark.range(40).toDF("node"), edges_df, iterations=6, damping=0.7
    )
    assert [score for _, score in collect_sorted_rows(result)] == pytest.approx(
        scores, rel=1e-12
    )


def test_frequent_pairs_with_baskets_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "ITEMS_PER_BLOCK", 4)
    rng = random.Random(0)
    transactions = [
        sorted(rng.sample(range(30), size))
        for size in (25, 25, 12, *rng.choices(range(1, 5), k=40))
    ]
    support = Counter(item for basket in transactions for item in basket)
    pair_counts = Counter(
        pair for basket in transactions for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, n * len(transactions) / (support[a] * support[b]))
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(transactions)
        for item in basket
    ]
    pairs_df = baskets.find_frequent_pairs(
        spark.createDataFrame(rows * 2, "basket int, item int")
    )
    assert collect_sorted_rows(pairs_df) == sort_nulls_first(expected)


def test_single_large_basket_is_not_exploded_into_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_basket_df = spark.range(3).selectExpr("1 AS basket", "id AS item")
    pairs_df = baskets.find_frequent_pairs(large_basket_df.union(small_basket_df))
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "baskets") == [
        (0, 1, 2),
        (0, 2, 2),
        (1, 2, 2),
    ]


def test_infrequent_pairs_in_small_baskets_are_not_materialized(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    # Each basket is a line (mod 13) in a 13x13 item grid, so only the duplicated basket shares a pair with another.
    lines = [
        [13 * x + (slope * x + intercept) % 13 for x in range(13)]
        for slope in range(13)
        for intercept in range(13)
    ]
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate([*lines, lines[0]])
        for item in basket
    ]
    pairs_df = baskets.find_frequent_pairs(
        spark.createDataFrame(rows, "basket int, item int")
    )
    assert collect_sorted_rows(pairs_df, "item_a", "item_b", "baskets") == [
        (a, b, 2) for a, b in combinations(lines[0], 2)
    ]
    assert max(df.count() for df in materialized_dfs) <= len(rows)
