"""Tests for detecting benchmark contamination in documents."""

from __future__ import annotations

import random
from itertools import product

from eventweir.llm.decontamination import (
    build_contamination_report,
    find_contamination,
    drop_contaminated_docs,
)
from tests.feeds import sort_nulls_first, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_words,
    table,
)
from tests.llm.test_structures import brute_force_tiles

BENCHMARK_WORDS = random_words(random.Random(1), 40)


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def test_detects_reordered_and_reformatted_passages_and_keeps_clean_rows(spark):
    filler = random_words(random.Random(2), 50_000)
    clauses = [BENCHMARK_WORDS[start : start + 5] for start in range(0, 40, 5)]
    words_by_doc_id = {
        1: [*filler, *BENCHMARK_WORDS],
        2: [word for clause in reversed(clauses) for word in (*clause, "meanwhile")],
        3: [f"“{word.upper()},\n" for word in BENCHMARK_WORDS],
        4: BENCHMARK_WORDS[10:20] + BENCHMARK_WORDS[:10],
        5: BENCHMARK_WORDS[:13],
        6: (BENCHMARK_WORDS[:12] + BENCHMARK_WORDS[20:27]) * 5,
        7: BENCHMARK_WORDS[::-1],
        8: ["too", "short"],
    }
    contaminated_null_id_rows = [(None, " ".join(BENCHMARK_WORDS))] * 2
    rows = [
        *((doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()),
        *contaminated_null_id_rows,
        *edge_case_documents(),
    ]
    docs_df = make_documents_df(spark, rows)
    items = [(9, " ".join(BENCHMARK_WORDS))] * 2 + [
        (1, None),
        (2, ""),
        (None, "too short"),
    ]
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, items))

    report_df = build_contamination_report(docs_df, matches_df)
    actual = collect_sorted_rows(
        report_df.filter("contaminated"),
        "doc_id",
        "n_items",
        "item_id",
        "coverage",
        "n_tiles",
    )
    assert actual[:5] == [
        *[(None, 1, 9, 1, 1)] * 2,
        (1, 1, 9, 1, 1),
        (2, 1, 9, 1, 8),
        (3, 1, 9, 1, 1),
    ]
    assert actual[5:] == [(4, 1, 9, 0.5, 2), (5, 1, 9, 13 / 40, 1)]
    assert report_df.count() == len(rows)
    clean_df = drop_contaminated_docs(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_nulls_first(
        row for row in rows[5:] if row not in contaminated_null_id_rows
    )


def test_contamination_matches_brute_force_tiling(spark):
    rng = random.Random(3)
    items = [random_words(rng, rng.randint(1, 14), vocabulary=4) for _ in range(15)]
    texts = [
        random_words(rng, rng.randint(0, 40), vocabulary=5)
        + items[0] * (doc_id % 3 == 0)
        for doc_id in range(60)
    ]
    pairs = product(range(len(texts)), range(len(items)))
    tilings = (
        (doc_id, item_id, brute_force_tiles(items[item_id], texts[doc_id], 3))
        for doc_id, item_id in pairs
    )
    expected = [
        tiling
        for tiling in tilings
        if sum(tile[2] for tile in tiling[2]) / len(items[tiling[1]]) >= 0.6
    ]
    docs, items = (
        list(enumerate(map(" ".join, sequences))) for sequences in (texts, items)
    )
    matches = find_contamination(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        min_match=3,
        min_coverage=0.6,
    ).collect()
    assert (
        sorted(
            (row.row_key.doc_id, row.item_id, list(map(tuple, row.tiles)))
            for row in matches
        )
        == expected
    )
    assert len(expected) > 50


def test_empty_benchmark_yields_no_contamination(spark):
    assert find_contamination(
        make_documents_df(spark, [(1, " ".join(BENCHMARK_WORDS))]),
        make_benchmark_df(spark, []),
    ).isEmpty()
