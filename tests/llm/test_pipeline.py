"""Tests for the corpus pipeline on synthetic documents and for every job on empty tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventweir.llm import jobs
from eventweir.llm.tables import materialize
from tests.feeds import collect_sorted_rows
from tests.llm.corpora import make_documents_df, edge_case_documents

JOBS = [
    jobs.deduplicated_lines,
    jobs.benchmark_contamination,
    jobs.language_model_scores,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.license_findings,
    jobs.near_duplicate_classes,
    jobs.nearest_vectors,
    jobs.packed_sequences,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_corpus(small_tables, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in "documents", "labels", "benchmark", "embeddings":
        pq.write_table(
            pq.read_schema(f"{small_tables}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_corpus, ahead, request, job):
    assert ahead(request.node, lambda job: job(spark, empty_corpus).collect()) == []


def test_each_stage_removes_only_its_target_cases(spark, medium_tables):
    benchmark_texts = pq.read_table(f"{medium_tables}/benchmark.parquet")[
        "text"
    ].to_pylist()
    # Reverse the benchmark's word order to get text that resembles the corpus but contains no benchmark item.
    first, second, third, fourth = (
        " ".join(" ".join(benchmark_texts[start::4]).split()[::-1])
        for start in range(4)
    )
    footer = "\nA footer that several pages have in common."
    texts = {
        1: first + footer,
        2: " ".join(f"{word}$$$" for word in first.split()),
        3: first + " One more.",
        4: f"{second} {benchmark_texts[0]}",
        5: third + footer,
        6: fourth + footer,
    }
    docs_df = make_documents_df(
        spark, [*texts.items(), *edge_case_documents()]
    ).withColumn("n_chars", F.length("text").cast("long"))
    schema, retained_ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, medium_tables))
        assert docs_df.dtypes == schema
        retained_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
                if doc_id in texts
            ]
        )
    assert retained_ids_by_stage == [
        [1, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
    ]

    test_cases_df = docs_df.filter("doc_id BETWEEN 1 AND 6")
    assert collect_sorted_rows(test_cases_df, "text", "n_chars") == sorted(
        (text, len(text)) for text in (first, third, fourth + footer)
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, medium_tables)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs_df, "doc_id")
