"""Exact top-k search by inner product over integer vectors, with no-random-access aggregation.

Implements NRA (Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", 2001). Each dimension is
a list of the rows, sorted by that component. The lists are scanned sequentially from both ends, because query
weights can be positive or negative. An unread component lies between the two cursors of its list, which gives a
lower and upper bound on each score. A query terminates once no row outside its top ``k`` can still enter it.

Rows and queries are hash-partitioned into blocks of bounded size. Each pair of blocks is searched in a task that
emits at most ``k`` rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.llm.tables import with_row_id, materialize
from eventweir.plans.sampling import get_shuffle_partitions

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 1024

# Fractions of each list to scan before updating the score bounds. The bounds tighten fastest near the end.
_SCAN_FRACTIONS = (1 / 16, 1 / 2, 7 / 8, 31 / 32, 1)
_QUERIES_PER_BATCH = 64
_TILE_KEY = ("row_block", "query_block")
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each component ``x`` of ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(embedding, lambda x: F.floor(x * scale)).alias("vector")
    return embeddings.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long"), vector
    )


def top_k_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring rows per query.

    Both inputs must match the output of ``quantize``. Ties go to the smaller ``vec_id``. A query never matches a row
    with its own id; duplicate rows and queries are otherwise treated independently. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus, queries = (
        materialize(with_row_id(df.select("vec_id", "vector"), "number"))
        for df in (corpus, queries)
    )
    num_row_blocks = math.ceil(corpus.count() / rows_per_block) or 1
    num_query_blocks = math.ceil(queries.count() / queries_per_block) or 1

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block_id = F.pmod(F.xxhash64("number"), F.lit(num_blocks)).cast("int")
        replicated = df.withColumns(
            {
                block_col: block_id,
                other_col: F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
            }
        )
        return replicated.repartition(get_shuffle_partitions(df), *_TILE_KEY).groupBy(
            *_TILE_KEY
        )

    def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        row_block = row_block.sort_by("vec_id")
        row_ids = row_block["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        query_idx, row_idx, scores = search_block(
            *_to_matrices(row_block["vector"], query_block["vector"]),
            row_ids,
            query_ids,
            k,
        )
        columns = [
            query_block["number"].take(query_idx),
            query_ids[query_idx],
            row_ids[row_idx],
            scores,
        ]
        return pa.table(columns, ["number", "query_id", "vec_id", "score"])

    tiles = group_by_tile(
        corpus, "row_block", num_row_blocks, "query_block", num_query_blocks
    ).cogroup(
        group_by_tile(
            queries, "query_block", num_query_blocks, "row_block", num_row_blocks
        )
    )
    candidates = tiles.applyInArrow(
        search_tile, "number long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """Per-dimension sorted lists of the rows, tracking a lower and upper bound for each component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._rows = np.argsort(vectors.T, axis=1)
        self._values = np.take_along_axis(vectors.T, self._rows, axis=1)
        self._seen, self._known = np.zeros(
            self._values.shape, dtype=bool
        ), np.zeros_like(self._values)
        self._depth, self._size = 0, len(vectors)

    def read(self, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        """Advance the scan to ``fraction`` of each list and return lower and upper bounds by dimension and row."""
        depth = math.ceil(self._size * fraction / 2)
        for span in slice(self._depth, depth), slice(
            self._size - depth, self._size - self._depth
        ):
            np.put_along_axis(
                self._known, self._rows[:, span], self._values[:, span], axis=1
            )
            np.put_along_axis(self._seen, self._rows[:, span], True, axis=1)
        self._depth = depth
        lower = self._values[:, [depth - 1]]
        upper = self._values[:, [-depth]]
        return np.where(self._seen, self._known, lower), np.where(
            self._seen, self._known, upper
        )


def search_block(
    vectors: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each query's top ``k`` rows. Ties go to the earlier row."""
    if not len(vectors) or not len(queries):
        return tuple(np.empty((3, 0), dtype=np.int64))
    sorted_lists = SortedLists(vectors)
    query_idx, row_idx = map(
        np.concatenate,
        zip(
            *scan_top_k(sorted_lists, queries, row_ids, query_ids, min(k, len(vectors)))
        ),
    )
    # The top-k rows may still have unread components, so finish the scan to compute their exact scores.
    components, _ = sorted_lists.read(1)
    return (
        query_idx,
        row_idx,
        _clip_to_int64((queries[query_idx] * components.T[row_idx]).sum(axis=1)).astype(
            np.int64
        ),
    )


def scan_top_k(
    sorted_lists: SortedLists,
    queries: np.ndarray,
    row_ids: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan until all queries terminate, yielding the query and row indices of each top ``k`` once it is final."""
    is_pending = np.ones(len(queries), dtype=bool)
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    for fraction in _SCAN_FRACTIONS:
        low, high = sorted_lists.read(fraction)
        worst_case = np.vstack([low, high])
        best_case = np.vstack([high, low])
        for batch in np.array_split(
            np.flatnonzero(is_pending), math.ceil(is_pending.sum() / _QUERIES_PER_BATCH)
        ):
            lower = _clip_to_int64(weights[batch] @ worst_case)
            upper = _clip_to_int64(weights[batch] @ best_case)
            is_self_match = query_ids[batch, None] == row_ids
            lower[is_self_match] = -math.inf
            threshold = np.partition(lower, -k, axis=1)[:, [-k]]
            is_candidate = (upper >= threshold) & ~is_self_match
            if fraction == 1:
                # The bounds are now exact, so any candidates in excess of k are tied at the threshold.
                is_tied = is_candidate & (upper == threshold)
                remaining_slots = k - (is_candidate & ~is_tied).sum(
                    axis=1, keepdims=True
                )
                is_candidate &= ~is_tied | (is_tied.cumsum(axis=1) <= remaining_slots)
            is_done = np.count_nonzero(is_candidate, axis=1) <= k
            is_pending[batch[is_done]] = False
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            yield batch[is_done][query_idx], row_idx
        if not is_pending.any():
            return


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, using the fastest dtype that keeps inner products exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(int(length.max(initial=1)) for length in lengths)
    matrices = [np.zeros((len(column), width), dtype=np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = pc.list_flatten(column).to_numpy()
    score_bound = width * math.prod(
        max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
