"""Tests for line deduplication against a brute-force reference, including incremental inserts and deletes."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from eventweir.jobs import get_equivalent_sql
from eventweir.llm import line_dedup
from eventweir.llm.jobs import deduplicated_lines
from eventweir.llm.line_dedup import LineIndex, restore_text
from tests.compare import assert_same_table
from tests.feeds import sort_nulls_first, collect_sorted_rows
from tests.llm.corpora import (
    Docs,
    ascii_lower,
    make_documents_df,
    edge_case_documents,
    run_sql,
)

FOOTER = "subscribe to our newsletter today"


def brute_force_deduplicate(indexed_docs: Docs, docs: Docs) -> Docs:
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        return (
            len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)] - {None})
        )

    return sort_nulls_first(
        (
            i,
            text
            and "\n".join(line for line in text.split("\n") if should_keep(i, line)),
        )
        for i, text in docs
    )


def make_corpus(doc_ids: range, seed: int = 0) -> Docs:
    rng = random.Random(seed)
    edge_cases = [
        FOOTER,
        f"\t {FOOTER.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        f"{FOOTER} ",
    ]
    lines = [
        *edge_cases * 5,
        *(f"a line of boilerplate, number {number}" for number in range(90)),
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
        for doc_id in doc_ids
    ]


def run_deduplication(spark, index: LineIndex, docs: Docs, **options) -> Docs:
    return collect_sorted_rows(
        index.deduplicate(make_documents_df(spark, docs), **options), "doc_id", "text"
    )


def test_deduplicates_edge_case_rows_with_broadcast_and_routed_filters(spark):
    docs = [
        *make_corpus(range(80)),
        *edge_case_documents(),
        (None, FOOTER),
        *[(5, f"{FOOTER}\nmore")] * 40,
    ]
    index = LineIndex(spark, max_buckets=4).insert(make_documents_df(spark, docs))
    assert (
        run_deduplication(spark, index, docs)
        == run_deduplication(spark, index, docs, max_broadcast_bytes=0)
        == brute_force_deduplicate(docs, docs)
    )

    input_df = make_documents_df(spark, docs).withColumns(
        {"original": F.col("text"), "n": F.size(F.split("text", "\n"))}
    )
    result_df = index.deduplicate(input_df)
    assert result_df.columns == [*input_df.columns, "dropped"]
    assert result_df.filter(
        ~restore_text(result_df.text, result_df.dropped, result_df.n).eqNullSafe(
            result_df.original
        )
    ).isEmpty()


def test_incremental_inserts_and_deletes_match_full_recompute(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return LineIndex(spark, str(tmp_path), max_buckets=8)

    monkeypatch.setattr(line_dedup, "MAX_SEGMENTS", 2)
    first_batch = [*make_corpus(range(15)), (None, FOOTER)]
    second_batch = make_corpus(range(15, 70), seed=1)
    all_docs = first_batch + second_batch
    deleted_docs = [*second_batch[::2], (None, FOOTER)]
    open_index().insert(make_documents_df(spark, first_batch)).insert(
        make_documents_df(spark, second_batch + first_batch[:3])
    )
    assert run_deduplication(spark, open_index(), all_docs) == brute_force_deduplicate(
        all_docs, all_docs
    )

    open_index().delete(
        make_documents_df(spark, [*deleted_docs, (999, "never inserted")])
    )
    assert run_deduplication(spark, open_index(), all_docs) == brute_force_deduplicate(
        list(set(all_docs) - set(deleted_docs)), all_docs
    )
    open_index().insert(make_documents_df(spark, deleted_docs))
    assert run_deduplication(spark, open_index(), all_docs) == brute_force_deduplicate(
        all_docs, all_docs
    )


def test_delete_reassigns_retained_line_until_below_min_document_count(spark):
    index = LineIndex(spark).insert(
        make_documents_df(spark, [(doc_id, FOOTER) for doc_id in range(4)])
    )
    assert collect_sorted_rows(
        index.delete(make_documents_df(spark, [(3, None)])).common_keys(),
        "documents",
        "keeper",
    ) == [(3, 2)]
    assert index.delete(make_documents_df(spark, [(0, None)])).common_keys().isEmpty()


def test_failed_delete_leaves_index_unchanged_and_mismatched_settings_are_rejected(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, [(doc_id, FOOTER) for doc_id in range(3)])
    index = LineIndex(spark, str(tmp_path)).insert(docs_df)
    with pytest.raises(SparkRuntimeException):
        index.delete(
            spark.range(3).selectExpr(
                "bigint(IF(id = 2, raise_error('lost'), id)) AS doc_id"
            )
        )
    assert collect_sorted_rows(
        LineIndex(spark, str(tmp_path)).common_keys(), "documents"
    ) == [(3,)]
    with pytest.raises(ValueError, match="min_length"):
        LineIndex(spark, str(tmp_path), min_length=5)


def test_job_matches_equivalent_sql(spark, medium_tables):
    expected = run_sql(
        medium_tables, "documents", get_equivalent_sql(deduplicated_lines)
    )
    assert_same_table(deduplicated_lines(spark, medium_tables).toArrow(), expected)
