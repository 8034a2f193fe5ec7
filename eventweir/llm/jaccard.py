"""Cluster near-duplicate documents with an exact self-join on the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of shingles, and a
document shorter than one shingle uses its whole word sequence as the only shingle. Two rows are linked if their
intersection is at least ``threshold`` times their union, in exact arithmetic. A row without words has an empty set
and no links.

Each stage processes fewer sets than the previous one, without losing any links:

1. Deduplicate rows with identical sets into one node, so a million duplicates cost a single search.
2. Prune sets with too many shingles that occur in no other set. This removes most of a corpus.
3. Group the remaining sets into neighbourhoods by their rarest shingles, and find their links with DivideSkip.
4. Contract the links into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.bloom import broadcast_prefilter
from eventweir.llm.neighbourhoods import NeighbourhoodSearch, build_neighbourhoods
from eventweir.llm.shingles import (
    compute_fingerprints,
    build_shingle_sets,
    count_unshared_shingles,
)
from eventweir.llm.tables import (
    ROW_KEY_TYPE,
    with_row_id,
    row_key,
    scratch,
    make_temp_column_names,
    materialize,
    text_or_empty,
)
from eventweir.llm.words import chunk_text_batches
from eventweir.operators.components import find_component_roots
from eventweir.plans.salting import lookup_join

SHINGLES_PER_BLOCK = 400_000

_SET_KEY = ["set_high", "set_low"]


def find_jaccard_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``n_links`` is the number of other rows directly linked to the row. Counting links is quadratic in the size of a
    near-duplicate group, though the work is spread over many tasks. If ``count_links`` is false, the column is
    omitted and the same clusters are found without comparing sets already known to be connected. The last columns
    are ``row_key`` and ``is_first``, which flags each cluster's representative. Null ids sort last.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = docs.select(row_key(), text_or_empty())
    with scratch(docs.sparkSession) as persist:
        fingerprints = persist(_fingerprint_texts(texts, shingle_words))
        first_row = F.min(
            F.struct(F.isnull("row_key.doc_id").alias("unnamed"), "row_key")
        ).alias("first")
        nodes = (
            fingerprints.filter("size > 0")
            .groupBy(*_SET_KEY, "size")
            .agg(F.count("*").alias("copies"), first_row)
        )
        nodes = persist(with_row_id(nodes, "node"))

        unshared_counts = count_unshared_shingles(
            texts.select("text"), shingle_words, _total_size(nodes)
        ).toDF("owner", "unshared")
        is_isolated = F.expr(
            f"set_high = owner AND (size - unshared) * {ratio.denominator} < size * {ratio.numerator}"
        )
        candidates = persist(nodes.join(unshared_counts, is_isolated, "anti"))

        shingle_sets = persist(_with_shingles(candidates, texts, shingle_words))
        search = NeighbourhoodSearch(
            persist(build_neighbourhoods(shingle_sets, _total_size(candidates), ratio)),
            ratio,
            shingles_per_block,
            persist,
        )
        links = persist(search.all_links() if count_links else search.spanning_links())

        clustered = lookup_join(
            fingerprints, _resolve_clusters(nodes, links), _SET_KEY, "left"
        )
        representative = F.coalesce("first.row_key", "row_key")
        link_cols = (
            [F.coalesce("links", F.lit(0)).alias("n_links")] if count_links else []
        )
        base_cols = [
            F.col("row_key.doc_id"),
            F.col("size").alias("n_shingles"),
            representative["doc_id"].alias("component_id"),
        ]
        return materialize(
            clustered.select(
                *base_cols,
                *link_cols,
                "row_key",
                (representative == F.col("row_key")).alias("is_first"),
            )
        )


def keep_cluster_representatives(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each cluster's representative with all its columns. Ties on both id and text are broken arbitrarily."""
    join_key, row_num_col = make_temp_column_names(docs, 2)
    ranked = docs.withColumn(join_key, row_key()).withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(join_key).orderBy(join_key))
    )
    representatives = clusters.filter("is_first").select(
        F.col("row_key").alias(join_key)
    )
    return (
        ranked.filter(F.col(row_num_col) == 1)
        .join(representatives, join_key, "semi")
        .drop(join_key, row_num_col)
    )


def _fingerprint_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches):
            shingle_sets = build_shingle_sets(chunk["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            yield pa.record_batch(
                [chunk["row_key"], *compute_fingerprints(shingle_sets), sizes],
                ["row_key", *_SET_KEY, "size"],
            )

    return texts.mapInArrow(
        fingerprint_batches,
        f"row_key {ROW_KEY_TYPE}, set_high long, set_low long, size long",
    )


def _with_shingles(nodes: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``node``, ``copies`` and packed ``shingles`` for ``nodes``, prefiltering texts before the shuffle."""
    node_keys = nodes.select("node", "copies", "first.row_key")
    prefilter = broadcast_prefilter(node_keys.select(F.xxhash64("row_key")))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(
            batch.filter(prefilter(batch["hashed"].to_numpy())) for batch in batches
        ):
            packed = [
                shingles.tobytes()
                for shingles in build_shingle_sets(chunk["text"], shingle_words)
            ]
            yield pa.record_batch({"row_key": chunk["row_key"], "shingles": packed})

    schema = f"row_key {ROW_KEY_TYPE}, shingles binary"
    shingle_sets = texts.withColumn("hashed", F.xxhash64("row_key")).mapInArrow(
        shingle_batches, schema
    )
    return (
        shingle_sets.dropDuplicates(["row_key"])
        .join(node_keys, "row_key")
        .drop("row_key")
    )


def _resolve_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set's cluster representative (``first``) and the link count of each of its rows (``links``)."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = find_component_roots(links.selectExpr("node AS source", "root AS target"))
    members = nodes.select("node", "first").join(roots, "node")
    representatives = lookup_join(
        roots,
        members.groupBy("leader").agg(F.min("first").alias("overall")),
        ["leader"],
    )
    total_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    joined = nodes.join(representatives, "node", "left").join(
        link_counts, "node", "left"
    )
    return joined.select(
        *_SET_KEY, F.coalesce("overall", "first").alias("first"), total_links
    )


def _total_size(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("size")).first()[0] or 0
