"""Held-out accuracy tests for the quality and toxicity classifiers. All insults and target groups are fictional."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventweir.llm.factorization import FactorizationMachine
from eventweir.llm.jobs import quality_scores, read_corpus_table, toxicity_scores
from eventweir.llm.labels import sample_labelled_texts
from eventweir.llm.quality import fit_quality_model, text_statistics, with_quality_score
from eventweir.llm.rules import fit_rules
from eventweir.llm.toxicity import fit_toxicity_model
from tests.feeds import collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_words,
    table,
)


def labels(spark, rows):
    return table(
        spark,
        [(doc_id, label, label) for doc_id, label in rows],
        "doc_id long, quality int, toxic int",
    )


def quality(training, known, docs):
    return with_quality_score(docs, fit_quality_model(training, known))


def toxicity(training, known, docs):
    return fit_toxicity_model(training, known).score(docs)


@pytest.mark.parametrize(
    ("job", "label", "least"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.9)],
)
def test_held_out_accuracy_on_sample_corpus(spark, medium_tables, job, label, least):
    scored_pdf = (
        job(spark, medium_tables)
        .join(read_corpus_table(spark, medium_tables, "labels"), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    majority_baseline = max(held_out_pdf[label].mean(), 1 - held_out_pdf[label].mean())
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= max(
        least, majority_baseline + 0.03
    )


def test_latent_factors_learn_term_interaction_that_linear_weights_cannot(spark):
    rng, rows, label_rows = random.Random(0), [], []
    for doc_id in range(900):
        # Each word is toxic for one subject and benign for the other, so no single term predicts the label.
        word = rng.choice(["rusty", "buggy"])
        subject = rng.choice(["martians", "robots"])
        rows.append(
            (
                doc_id,
                " ".join(rng.sample([word, subject, *random_words(rng, 10, 300)], 12)),
            )
        )
        label_rows.append((doc_id, int((word == "rusty") == (subject == "robots"))))

    def compute_accuracy(rank):
        model = fit_toxicity_model(
            make_documents_df(spark, rows), labels(spark, label_rows[:700]), rank=rank
        )
        scores = dict(
            collect_sorted_rows(
                model.score(make_documents_df(spark, rows[700:])), "doc_id", "score"
            )
        )
        return np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in label_rows[700:]]
        )

    assert compute_accuracy(rank=8) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_learns_interaction_between_infrequent_terms(spark):
    rng, rows, label_rows = random.Random(4), [], []
    for doc_id in range(4200):
        word = rng.choice(["rusty", "buggy"])
        subject = rng.choice(["martians", "robots"])
        is_toxic = (word == "rusty") == (subject == "robots")
        has_pair = doc_id % 20 == 0 or doc_id >= 4000
        # Each paired term appears in about 100 examples, while each of the 3,000 other terms appears in about 150.
        words = (
            [*random_words(rng, 10, 3000), word, subject]
            if has_pair
            else random_words(rng, 120, 3000) + ["blorft"] * is_toxic
        )
        rows.append((doc_id, " ".join(words)))
        label_rows.append((doc_id, int(is_toxic)))
    scored_df = toxicity(
        make_documents_df(spark, rows),
        labels(spark, label_rows[:4000]),
        make_documents_df(spark, rows[4000:]),
    )
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in label_rows[4000:]]
        )
        > 0.95
    )


def test_detects_single_insult_at_end_of_long_text(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(random_words(rng, 60, 2000) + ["Blorft!"] * (i % 8 == 0)))
        for i in range(600)
    ]
    long_text = " ".join(random_words(rng, 100_000, 2000))
    labels_df = labels(spark, [(i, int(i % 8 == 0)) for i in range(600)])
    scored_df = toxicity(
        make_documents_df(spark, rows),
        labels_df,
        make_documents_df(spark, [(1, long_text), (2, f"{long_text} blorft")]),
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        scored_df, "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_detects_insult_with_unseen_suffix(spark):
    rng = random.Random(2)
    rows = [
        (i, " ".join(random_words(rng, 60, 2000) + [f"blorft{i}"] * (i % 8 == 0)))
        for i in range(600)
    ]
    labels_df = labels(spark, [(i, int(i % 8 == 0)) for i in range(600)])
    clean_text = " ".join(random_words(rng, 60, 2000))
    scored_df = toxicity(
        make_documents_df(spark, rows),
        labels_df,
        make_documents_df(spark, [(1, clean_text), (2, f"{clean_text} Blorftesque")]),
    )
    (_, clean_score), (_, toxic_score) = collect_sorted_rows(
        scored_df, "doc_id", "score"
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_toxic_near_duplicates_do_not_inflate_score_of_benign_words(spark):
    rng = random.Random(3)
    rows = [
        (i, " ".join(random_words(rng, 60, 2000) + ["blorft"] * (i % 8 == 0)))
        for i in range(600)
    ]
    clean_text = " ".join(random_words(rng, 300))
    near_duplicates = [(600 + i, f"blorft {clean_text} copy{i}") for i in range(60)]
    labels_df = labels(spark, [(i, int(i % 8 == 0 or i >= 600)) for i in range(660)])
    ((score,),) = collect_sorted_rows(
        toxicity(
            make_documents_df(spark, rows + near_duplicates),
            labels_df,
            make_documents_df(spark, [(1, clean_text)]),
        ),
        "score",
    )
    assert score < 0.1


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.ones(1), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    x = rng.normal(size=5)
    interaction_sum = sum(
        model.factors[i] @ model.factors[j] * x[i] * x[j]
        for i in range(5)
        for j in range(i)
    )
    assert model.probability(x[None]) == pytest.approx(
        1 / (1 + np.exp(-1 - model.weights @ x - interaction_sum))
    )


def test_small_rule_set_learns_conjunction_and_runs_as_single_expression(spark):
    features = np.random.default_rng(0).random((3000, 4))
    targets = (
        ((features[:, 0] > 0.5) & (features[:, 1] < 0.4)) | (features[:, 2] > 0.9)
    ).astype(int)
    rules = fit_rules(dict(zip("abcd", features[:2000].T)), targets[:2000])
    assert len(rules.weights) < 30 and " AND " in rules.describe()

    held_out_df = table(
        spark, features[2000:].tolist(), "a double, b double, c double, d double"
    )
    scores = (
        held_out_df.select(F.struct("*").alias("x"))
        .select(rules.probability("x"))
        .toArrow()[0]
        .to_numpy()
    )
    assert ((scores >= 0.5) == targets[2000:]).mean() > 0.98


def test_computes_text_statistics(spark):
    (stats,) = (
        make_documents_df(spark, [(1, "GO go go go\n#1 now!")])
        .select(text_statistics(F.col("text")))
        .first()
    )
    assert stats[:7] == pytest.approx((6, 14 / 6, 3, 3 / 6, 3 / 6, 1 / 6, 1 / 6))
    assert stats[7:] == pytest.approx((2 / 14, 1 / 14, 0, 1 / 14, 0, 1 / 14))


@pytest.mark.parametrize("classify", [quality, toxicity])
def test_scores_every_row_with_edge_case_documents_and_labels(spark, classify):
    docs = make_documents_df(spark, edge_case_documents())
    invalid_labels = [(-6, None), (None, 1), (-3, 7), (8, 0)]
    labels_df = labels(
        spark, [(-1, 1), (-2, 0), (-4, 1), (-4, 1), (-5, 0), (-5, 1), *invalid_labels]
    )
    scored_df = classify(docs, labels_df, docs.withColumn("score", F.lit("old")))
    assert scored_df.columns == [*docs.columns, "score"]
    assert [0 < score < 1 for (score,) in collect_sorted_rows(scored_df, "score")] == [
        True
    ] * len(edge_case_documents())


@pytest.mark.parametrize("classify", [quality, toxicity])
@pytest.mark.parametrize(("known", "score"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, classify, known, score
):
    docs = make_documents_df(spark, [(1, "one text"), (2, None)])
    assert (
        collect_sorted_rows(classify(docs, labels(spark, known), docs), "score")
        == [pytest.approx((score,))] * 2
    )


def test_labelled_sample_is_capped_at_max_examples(spark):
    docs = make_documents_df(spark, [(i, str(i)) for i in range(50)])
    labels_df = labels(spark, [(i, i % 2) for i in range(50)])
    assert (
        sample_labelled_texts(docs, labels_df, "toxic", max_examples=20).count() == 20
    )
