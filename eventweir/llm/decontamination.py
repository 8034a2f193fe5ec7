"""Detect benchmark contamination in documents, including reordered or fragmented passages.

Texts are tokenized into lowercase alphanumeric words, so punctuation and layout are ignored. A *seed* is an n-gram
of ``min_match`` words. A single scan reduces each document to the words covered by seeds that may occur in the
benchmark. These excerpts are joined to the benchmark items on their seeds, and pairs that share enough seeds are
compared by greedy string tiling. An item contaminates a document if the tiles cover at least ``min_coverage`` of
the item's words, or if a single tile has at least ``long_match`` words, which catches passages from long items.

The benchmark has the columns ``item_id`` and ``text``, and may be of any size. Items and documents with fewer than
``min_match`` words never match. Benchmark items are deduplicated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import lengths_to_offsets, distinct, find_run_offsets
from eventweir.llm.bloom import Prefilter, broadcast_prefilter
from eventweir.llm.tables import (
    ROW_KEY_TYPE,
    doc_id,
    with_row_id,
    row_key,
    scratch,
    make_temp_column_names,
    materialize,
    sanitized_text,
)
from eventweir.llm.tiling import Tile, find_greedy_tiles
from eventweir.llm.words import tokenize_terms, chunk_text_batches
from eventweir.plans.salting import SaltingPlan, lookup_join

MIN_MATCH = 4
MIN_COVERAGE = 0.5
LONG_MATCH = 13

_TILES_TYPE = "array<struct<item_start: int, text_start: int, length: int>>"
_GAP_SENTINEL = np.uint64(0)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    long_match: int = LONG_MATCH,
) -> DataFrame:
    """Return one row per distinct pair of a document and a benchmark item that contaminates it.

    The columns are ``row_key`` (which includes ``doc_id``), ``item_id``, ``coverage`` and ``tiles``, longest first.
    A tile's ``item_start`` and ``text_start`` are zero-based word offsets, and its ``length`` is in words.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    with scratch(docs.sparkSession) as persist:
        items = persist(
            with_row_id(_tokenize_benchmark_items(benchmark, min_match), "item")
        )
        item_seeds = items.select(
            "item", F.size("item_words").alias("size"), F.explode("seeds").alias("seed")
        )
        item_seeds = persist(item_seeds.groupBy("seed", "item", "size").count())
        prefilter = broadcast_prefilter(item_seeds.select("seed"))
        excerpts = persist(
            with_row_id(
                _extract_candidate_excerpts(docs, prefilter, min_match), "excerpt"
            )
        )

        excerpt_seeds = excerpts.select(
            "excerpt", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        shared_seeds = SaltingPlan.plan(["seed"], excerpt_seeds, item_seeds).join(
            excerpt_seeds, item_seeds
        )
        pairs = shared_seeds.groupBy("excerpt", "item", "size").agg(
            F.sum("count").alias("shared")
        )
        # Tiles consist of shared seeds, so the seed count gives an upper bound on both coverage and tile length.
        may_reach_coverage = F.col("shared") * min_match / F.col("size") >= min_coverage
        pairs = persist(
            pairs.filter(
                may_reach_coverage | (F.col("shared") + min_match > long_match)
            ).select("excerpt", "item")
        )

        pairs = lookup_join(pairs, items.drop("seeds"), ["item"]).join(
            excerpts.drop("seeds"), "excerpt"
        )
        schema = f"row_key {ROW_KEY_TYPE}, item_id long, coverage double, tiles {_TILES_TYPE}"
        tiled_pairs = pairs.mapInArrow(
            partial(_tile_pairs, min_match=min_match), schema
        )
        is_contaminated = (F.col("coverage") >= min_coverage) | (
            F.array_max("tiles.length") >= long_match
        )
        return materialize(tiled_pairs.filter(is_contaminated).distinct())


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the matching item count ``n_items`` for each row of ``docs``.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by the
    smallest ``item_id``. For a clean document they are null, 0 and 0.
    """
    best_match = F.min(
        F.struct(
            -F.col("coverage"), "item_id", F.size("tiles").alias("n_tiles"), "coverage"
        )
    )
    match_stats = matches.groupBy("row_key").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    joined = docs.select(doc_id(), row_key()).join(
        materialize(match_stats), "row_key", "left"
    )
    is_contaminated = F.isnotnull("best").alias("contaminated")
    report = joined.select(
        "doc_id",
        is_contaminated,
        "n_items",
        "best.item_id",
        "best.coverage",
        "best.n_tiles",
    )
    return report.fillna(0, ["n_items", "coverage", "n_tiles"])


def drop_contaminated_docs(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving all columns."""
    (join_key,) = make_temp_column_names(docs, 1)
    return (
        docs.withColumn(join_key, row_key())
        .join(matches.select(F.col("row_key").alias(join_key)), join_key, "anti")
        .drop(join_key)
    )


def _tokenize_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = tokenize_terms(chunk["text"])
            seeds, is_complete = words.ngrams(min_match)
            columns = [
                _to_list_array(words.hashes, words.bounds),
                _to_list_array(
                    seeds[is_complete], lengths_to_offsets(is_complete)[words.bounds]
                ),
            ]
            yield pa.record_batch(
                [chunk["item_id"], *columns], ["item_id", "item_words", "seeds"]
            )

    items = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    return items.mapInArrow(
        tokenize_batches, "item_id long, item_words array<long>, seeds array<long>"
    )


def _extract_candidate_excerpts(
    docs: DataFrame, prefilter: Prefilter, min_match: int
) -> DataFrame:
    """Extract each row's ``seeds`` that pass the prefilter, the ``words`` they cover and their positions (``places``).

    Rows with no such seeds are dropped.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            words = tokenize_terms(chunk["text"])
            seeds, is_complete = words.ngrams(min_match)
            starts = np.flatnonzero(is_complete & prefilter(seeds))
            row_indices = words.owners
            covered = distinct((starts[:, None] + np.arange(min_match)).ravel())
            seed_offsets = find_run_offsets(row_indices[starts])
            word_offsets = find_run_offsets(row_indices[covered])
            columns = {
                "row_key": chunk["row_key"].take(
                    row_indices[starts[seed_offsets[:-1]]]
                ),
                "seeds": _to_list_array(seeds[starts], seed_offsets),
                "words": _to_list_array(words.hashes[covered], word_offsets),
                "places": _to_list_array(
                    covered - words.bounds[row_indices[covered]], word_offsets
                ),
            }
            yield pa.record_batch(columns)

    schema = f"row_key {ROW_KEY_TYPE}, seeds array<long>, words array<long>, places array<long>"
    return docs.select(row_key(), sanitized_text()).mapInArrow(extract_excerpts, schema)


def _tile_pairs(
    batches: Iterator[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in Tile._fields]))
    for batch in batches:
        coverages, tilings = [], []
        for pair in zip(batch["item_words"], batch["words"], batch["places"]):
            item_words, words, positions = (column.values.to_numpy() for column in pair)
            # Insert a non-matching sentinel wherever words were dropped, so that no tile spans a gap.
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            words, positions = np.insert(
                words.view(np.uint64), gaps, _GAP_SENTINEL
            ), np.insert(positions, gaps, -1)
            tiles = find_greedy_tiles(item_words.view(np.uint64), words, min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            tilings.append(
                [
                    (tile.item_start, int(positions[tile.text_start]), tile.length)
                    for tile in tiles
                ]
            )
        columns = [pa.array(coverages, pa.float64()), pa.array(tilings, tiles_type)]
        yield pa.record_batch(
            [batch["row_key"], batch["item_id"], *columns],
            ["row_key", "item_id", "coverage", "tiles"],
        )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))
