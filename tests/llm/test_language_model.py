"""Tests for language model scores against a reference built from exact n-gram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from eventweir.llm.jobs import language_model_scores
from eventweir.llm.language_model import train_language_model
from tests.feeds import sort_nulls_first, collect_sorted_rows
from tests.llm.corpora import (
    Docs,
    make_documents_df,
    edge_case_documents,
    random_words,
    split_words,
)

START, END = ("start",), ("end",)


def brute_force_scores(training_docs: Docs, docs: Docs, order: int) -> list[tuple]:
    def extract_ngrams(text):
        tokens = [*[START] * (order - 1), *split_words(text), END]
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    counts = Counter(
        ngram[skip:]
        for _, text in training_docs
        for ngram in extract_ngrams(text)
        for skip in range(order)
    )
    smoothed_total = (
        sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    )

    def estimate_count(ngram):
        if ngram[-1] == START:
            return len(training_docs)
        if len(ngram) == 1 or not counts[ngram]:
            return counts[ngram]
        bucket_min = 2 ** (counts[ngram].bit_length() - 1)
        return min(
            (bucket_min * (2 * bucket_min - 1)) ** 0.5,
            estimate_count(ngram[1:]),
            estimate_count(ngram[:-1]),
        )

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / smoothed_total
        backoff_weight = 8 * max(estimate_count(ngram[:-1]), 1) ** 0.7
        return (
            estimate_count(ngram) + backoff_weight * estimate_probability(ngram[1:])
        ) / (estimate_count(ngram[:-1]) + backoff_weight)

    def score_ngrams(ngrams):
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            *(
                sum(math.log10(estimate_probability(ngram[-n:])) for ngram in ngrams)
                for n in (1, order)
            ),
        )

    return sort_nulls_first(
        (doc_id, *score_ngrams(extract_ngrams(text))) for doc_id, text in docs
    )


@pytest.mark.parametrize(("order", "max_broadcast_bytes"), [(2, 1 << 30), (3, 0)])
def test_large_filter_scores_match_exact_quantized_counts(
    spark, order, max_broadcast_bytes
):
    rng = random.Random(0)
    docs = [
        (doc_id, " ".join(random_words(rng, rng.randrange(40), 12)).title())
        for doc_id in range(90)
    ] + edge_case_documents()
    training_docs = docs[30:-1]
    model = train_language_model(
        make_documents_df(spark, training_docs),
        order,
        bits_per_entry=20_000,
        text_bytes_per_shard=9000,
    )
    actual = collect_sorted_rows(
        model.score(make_documents_df(spark, docs), max_broadcast_bytes)
    )
    expected = brute_force_scores(training_docs, docs, order)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


def test_word_order_affects_model_score_but_not_base_score(spark):
    cycle = random_words(random.Random(1), 200) * 2
    rng = random.Random(2)
    training_docs = [
        (start, " ".join(cycle[start : start + 30])) for start in range(200)
    ]
    docs = [(1, " ".join(cycle[:100])), (2, " ".join(rng.sample(cycle[:100], 100)))]
    model = train_language_model(make_documents_df(spark, training_docs))
    ordered, shuffled = (
        model.score(make_documents_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score - 100 > ordered.base_score > shuffled.score


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0, 0)]


def test_job_fits_on_training_fold_and_beats_baseline_on_held_out_rows(
    spark, medium_tables
):
    scores_pdf = language_model_scores(spark, medium_tables).toPandas()
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert held_out_pdf.n_known.sum() < held_out_pdf.n_tokens.sum()
    assert (
        held_out_pdf.base_score.sum() < held_out_pdf.score.sum()
        and scores_pdf.score.max() < 0
    )
