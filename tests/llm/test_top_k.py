"""Tests for top-k vector search against brute-force scoring of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from eventweir.jobs import get_equivalent_sql
from eventweir.llm.jobs import nearest_vectors
from eventweir.llm.top_k import SortedLists, quantize, scan_top_k, top_k_search
from tests.compare import assert_same_table
from tests.feeds import collect_sorted_rows
from tests.llm.corpora import run_sql, table


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        exact_scores = (
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in exact_scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(("spread", "k"), [(2, 5), (60, 500), (10**6, 3), (2**33, 4)])
def test_handles_ties_duplicates_mixed_dimensions_and_large_components(
    spark, spread, k
):
    rng = random.Random(spread)
    rows = [
        (i, [rng.randint(-spread, spread) for _ in range(rng.choice([6, 6, 6, 3, 0]))])
        for i in range(-20, 130)
    ]
    rows += [(200 + i, rows[0][1]) for i in range(60)] + rows[:3]
    input_dfs = (
        table(spark, input_rows, "vec_id long, vector array<long>")
        for input_rows in (rows, rows[::7])
    )
    result_df = top_k_search(*input_dfs, k, rows_per_block=70, queries_per_block=12)
    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, rows[::7], k)


def test_scan_terminates_early_when_one_vector_dominates():
    class SortedListsSpy(SortedLists):
        def read(self, share):
            self.share = share
            return super().read(share)

    vectors = np.random.default_rng(0).integers(0, 10, (1000, 4)).astype(float)
    vectors[123] = 100
    sorted_lists = SortedListsSpy(vectors)
    ((_, rows),) = scan_top_k(
        sorted_lists, np.ones((1, 4)), np.arange(1000), np.array([-1]), k=1
    )
    assert rows.tolist() == [123] and sorted_lists.share < 0.1


def test_quantize_drops_invalid_embeddings(spark):
    invalid_rows = [
        (1, None),
        (2, [None]),
        (3, [math.nan]),
        (4, [0.0, -math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = table(
        spark,
        [*invalid_rows, (5, [-0.01, 0.99]), (6, [])],
        "vec_id long, embedding array<float>",
    )
    assert collect_sorted_rows(quantize(embeddings_df, 64)) == [(5, [-1, 63]), (6, [])]


def test_job_matches_equivalent_sql(spark, medium_tables):
    expected = run_sql(medium_tables, "embeddings", get_equivalent_sql(nearest_vectors))
    assert_same_table(nearest_vectors(spark, medium_tables).toArrow(), expected)
