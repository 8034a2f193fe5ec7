"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended, so a null or empty text
has one token. Every n-gram of every training row is counted, without pruning. Unigram counts are stored exactly;
higher-order n-grams take about two bytes each in the filter.

A token's unigram probability is ``(c + 1) / (N + V + 1)``, where ``c`` is its count, ``N`` the number of training
tokens and ``V`` the vocabulary size. Each longer context ``h`` then updates the probability ``p`` to
``(c(h, token) + m * p) / (c(h) + m)``. This is Witten-Bell smoothing, with the number ``m`` of distinct tokens
after ``h`` estimated from ``c(h)`` by Heaps' law. An n-gram's count is capped at the counts of its prefix and
suffix, which removes many false positives (Talbot and Osborne, "Smoothed Bloom filter language models", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_run_offsets,
    unpack,
)
from eventweir.llm.bloom import LogFrequencyFilter
from eventweir.llm.shards import (
    MAX_BROADCAST_BYTES,
    SHARD_SCHEMA,
    ShardedTable,
    SortedTable,
    split_by_shard,
)
from eventweir.llm.tables import doc_id, materialize, text_or_empty
from eventweir.llm.words import TokenHashes, tokenize_whitespace, chunk_text_batches

TEXT_BYTES_PER_SHARD = 12 << 20

_KEYS_PER_BATCH = 3_000_000
_HEAPS_FACTOR, _HEAPS_EXPONENT = 8.0, 0.7
_START, _END = np.uint64(1), np.uint64(2)
_TOKENS, _NGRAMS = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    """N-gram counts up to ``order``, from ``tokens`` training tokens of which ``vocabulary`` are distinct."""

    counts: ShardedTable
    order: int
    texts: int
    tokens: int
    vocabulary: int

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and log10 probabilities.

        ``score`` uses the full model and ``base_score`` uses unigrams only. Both are 0 if the model was trained
        on no rows.
        """
        order = self.order
        text_count = self.texts
        denominator = self.tokens + self.vocabulary + 1

        def prepare_lookup(chunk: pa.RecordBatch):
            keys, offsets = _compute_ngram_keys(chunk["text"], order)
            starts = offsets[:-1]

            def compute_scores(
                token_counts: np.ndarray, ngram_counts: np.ndarray
            ) -> pa.RecordBatch:
                base = (token_counts + 1) / denominator
                smoothed = _interpolate(
                    base,
                    token_counts,
                    ngram_counts.reshape(order - 1, -1),
                    starts,
                    text_count,
                )
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.add.reduceat(
                        token_counts > 0, starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(np.log10(base), starts),
                    "score": np.add.reduceat(np.log10(smoothed), starts),
                }
                return pa.record_batch(columns)

            return keys, compute_scores

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return self.counts.map_chunks(
            docs.select(doc_id(), text_or_empty()),
            prepare_lookup,
            schema,
            max_broadcast_bytes,
        )


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> LanguageModel:
    """Count the n-grams of ``docs`` in one shuffle. A larger corpus produces more shards rather than larger ones.

    Counts are pre-aggregated in each task, so frequent n-grams do not skew their shards. With ``bits_per_entry``
    set to 10, the false positive rate is about 2% per probe.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = docs.select(text_or_empty())
    text_count, text_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    shard_count = (text_bytes or 0) * (order - 1) // text_bytes_per_shard + 1

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = {_TOKENS: [], _NGRAMS: []}
        for chunk in chunk_text_batches(batches):
            for kind, keys in enumerate(_compute_ngram_keys(chunk["text"], order)[0]):
                buffers[kind].append(keys)
                if sum(map(len, buffers[kind])) >= _KEYS_PER_BATCH:
                    yield _pack_counts_by_shard(kind, buffers[kind], shard_count)
                    buffers[kind] = []
        yield from (
            _pack_counts_by_shard(kind, buffer, shard_count)
            for kind, buffer in buffers.items()
            if buffer
        )

    def build_shard(group_key: tuple, partial_counts: pa.Table) -> pa.Table:
        kind, shard = (part.as_py() for part in group_key)
        keys, inverse = np.unique(
            unpack(partial_counts["keys"], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(inverse, unpack(partial_counts["counts"], np.uint32)[0])
        lookup = (
            SortedTable(keys, counts)
            if kind == _TOKENS
            else LogFrequencyFilter.of(keys, counts, bits_per_entry)
        )
        row = {
            "kind": kind,
            "shard": shard,
            "data": lookup.to_bytes(),
            "keys": len(keys),
            "total": int(counts.sum()),
        }
        return pa.Table.from_pylist([row])

    partial_counts = texts.mapInArrow(
        count_partition_ngrams, "kind long, shard long, keys binary, counts binary"
    )
    table = materialize(
        partial_counts.groupBy("kind", "shard").applyInArrow(
            build_shard, f"{SHARD_SCHEMA}, keys long, total long"
        )
    )
    token_count, vocab_size = (
        table.filter(F.col("kind") == _TOKENS)
        .agg(F.sum("total"), F.sum("keys"))
        .first()
    )
    counts = ShardedTable(
        table.select("kind", "shard", "data"),
        shard_count,
        [SortedTable, LogFrequencyFilter],
    )
    return LanguageModel(counts, order, text_count, token_count or 0, vocab_size or 0)


def _compute_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the token keys, the keys of the n-grams ending at each token (by increasing n), and the text offsets."""
    words = tokenize_whitespace(texts)
    padded_offsets = lengths_to_offsets(words.counts + order)
    starts = padded_offsets[:-1] + order - 1
    padded = TokenHashes(np.full(padded_offsets[-1], _START), padded_offsets)
    padded.hashes[concat_ranges(starts, words.counts)] = words.hashes
    padded.hashes[padded_offsets[1:] - 1] = _END
    ends = concat_ranges(starts, words.counts + 1)
    tokens, *ngrams = (
        padded.ngrams(length)[0][ends - length + 1] for length in range(1, order + 1)
    )
    return [tokens, np.concatenate(ngrams)], lengths_to_offsets(words.counts + 1)


def _pack_counts_by_shard(
    kind: int, key_arrays: list[np.ndarray], shard_count: int
) -> pa.RecordBatch:
    keys = np.concatenate(key_arrays)
    keys.sort()
    run_offsets = find_run_offsets(keys)
    keys = keys[run_offsets[:-1]]
    counts = np.diff(run_offsets).astype(np.uint32)
    shards, offsets = split_by_shard(keys, shard_count)
    columns = [
        np.full_like(shards, kind),
        shards,
        pack(keys, offsets),
        pack(counts, offsets),
    ]
    return pa.record_batch(columns, ["kind", "shard", "keys", "counts"])


def _interpolate(
    probs: np.ndarray,
    lower_order_counts: np.ndarray,
    ngram_counts: np.ndarray,
    starts: np.ndarray,
    text_count: int,
) -> np.ndarray:
    """Apply Witten-Bell interpolation to the token probabilities, one n-gram order at a time."""
    for counts in ngram_counts:
        # The context of an n-gram is the (n-1)-gram that ends one token earlier, or the start of a text.
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[starts] = text_count
        lower_order_counts = np.minimum(
            counts, np.minimum(context_counts, lower_order_counts)
        )
        distinct_successors = (
            _HEAPS_FACTOR * np.maximum(context_counts, 1) ** _HEAPS_EXPONENT
        )
        probs = (lower_order_counts + distinct_successors * probs) / (
            context_counts + distinct_successors
        )
    return probs
