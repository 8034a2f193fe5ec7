"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from eventweir.llm import shingles
from eventweir.llm.jaccard import keep_cluster_representatives, find_jaccard_clusters
from tests.feeds import sort_nulls_first, collect_sorted_rows
from tests.llm.corpora import (
    Docs,
    make_documents_df,
    edge_case_documents,
    random_words,
    split_words,
)


def brute_force_clusters(
    docs: Docs, shingle_length: int, threshold: Fraction
) -> list[tuple]:
    tokenized_docs = [split_words(text) for _, text in docs]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_length])
            for i in range(max(len(words) - shingle_length, 0) + 1)
        }
        - {()}
        for words in tokenized_docs
    ]
    clusters = [{row} for row in range(len(docs))]
    link_counts = [0] * len(docs)
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            merged_cluster = clusters[left] | clusters[right]
            for row in merged_cluster:
                clusters[row] = merged_cluster
    component_ids = [
        min({docs[row][0] for row in members} - {None}, default=None)
        for members in clusters
    ]
    return sort_nulls_first(
        zip(
            (doc_id for doc_id, _ in docs),
            map(len, shingle_sets),
            component_ids,
            link_counts,
        )
    )


def make_corpus() -> Docs:
    """Build a corpus with many near-duplicates, a similarity chain, exact duplicates, a shared passage and short texts that match by chance."""
    rng = random.Random(0)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = random_words(
                rng, rng.randint(0, 1), 5
            )
        return words

    original = random_words(rng, 120)
    chain = random_words(rng, 300)
    passage = random_words(rng, 80)
    texts = [
        *(apply_random_edits(original, rng.randrange(6)) for _ in range(150)),
        *(chain[start : start + 100] for start in range(0, 200, 5)),
        *[random_words(rng, 30)] * 60,
        *(passage + random_words(rng, rng.randrange(25)) for _ in range(50)),
        *(random_words(rng, rng.randrange(14), 2) for _ in range(100)),
    ]
    return [
        *zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)),
        *edge_case_documents(),
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "block"), [(3, "0.9", 10**6), (5, "0.8", 8000)]
)
def test_clusters_and_link_counts_match_brute_force(spark, length, threshold, block):
    clusters_df = find_jaccard_clusters(
        make_documents_df(spark, make_corpus()),
        length,
        float(threshold),
        shingles_per_block=block,
    )
    expected = brute_force_clusters(make_corpus(), length, Fraction(threshold))
    assert (
        collect_sorted_rows(
            clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
        )
        == expected
    )


def test_finds_same_clusters_without_link_counts_and_keeps_one_row_per_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_SHARD", 5000)
    monkeypatch.setattr(shingles, "SHINGLES_PER_PARCEL", 3000)
    docs_df = make_documents_df(spark, make_corpus())
    clusters_df = find_jaccard_clusters(
        docs_df, count_links=False, shingles_per_block=3000
    )
    expected = brute_force_clusters(make_corpus(), 5, Fraction("0.8"))
    assert collect_sorted_rows(clusters_df, "doc_id", "n_shingles", "component_id") == [
        row[:3] for row in expected
    ]

    deduplicated_df = keep_cluster_representatives(docs_df, clusters_df)
    component_ids = {row[2] for row in expected}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_nulls_first(
        {row for row in make_corpus() if row[0] in component_ids}
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(1), 22)
    docs = [
        (1, " ".join(words[:20]).upper()),
        (2, "\n".join(words)),
        (3, " ".join(words[3:])),
    ]
    actual = collect_sorted_rows(
        find_jaccard_clusters(make_documents_df(spark, docs), 3, 0.9),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == [(1, 18, 1), (2, 20, 1), (3, 17, 3)]
