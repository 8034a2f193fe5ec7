"""Text toxicity scoring with a factorization machine over hashed terms.

Pairwise factors capture interactions that a linear model cannot, such as an insult that is toxic only alongside
the mention of a group. Terms are lowercased runs of letters and digits, hashed into buckets. Their *stems* (the first
few bytes) are hashed too, so an insult is recognized in inflections or compounds absent from the training data. A
repeated stem activates a second bucket, since one harmless word may begin like an insult but several rarely do.

Two kinds of bucket are selected as features. *Discriminative* buckets correlate with the label on their own; they have
the value 1, so a slur weighs the same in long and short texts. *Common* buckets are all others that occur in at least
five examples, and may matter only in interactions; their values are L2-normalized so that the many pairs in a long text
do not dominate its score. Each feature has its own weight and latent factor, regardless of the number of features.

Texts with no terms, including null and empty texts, are scored from the bias alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import distinct, search_sorted, hash_to_range
from eventweir.llm.factorization import (
    BATCH_ROWS,
    FactorizationMachine,
    SparseMatrix,
    fit_factorization_machine,
)
from eventweir.llm.labels import MAX_EXAMPLES, collect_examples, sample_labelled_texts
from eventweir.llm.shingles import compute_fingerprints, build_shingle_sets
from eventweir.llm.tables import scratch, sanitized_text
from eventweir.llm.words import tokenize_terms_and_stems, chunk_text_batches

NUM_BUCKETS = 1 << 26
STEM_BYTES = (4, 5, 6)

# G-test threshold. A bucket independent of the label exceeds it with a probability of about 1 in 10,000.
_MIN_EVIDENCE = 15.0
_MIN_TEXTS = 5
_SHINGLE_WORDS, _SKETCH_SHINGLES = 5, 2
_TELLING_PENALTY = 0.05
_COMMON_PENALTY = 2.0
_FACTOR_PENALTY = 1.0


@dataclass(frozen=True)
class TermFeatures:
    """The sorted ``buckets`` selected as features, with a ``telling`` mask marking the discriminative ones."""

    buckets: np.ndarray
    telling: np.ndarray

    def held(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each chunk, yield the feature indices (sorted within each text) and the feature count per text."""
        for chunk in chunk_text_batches(
            pa.table({"text": texts}).to_batches(BATCH_ROWS)
        ):
            buckets, text_idx = _get_bucket_text_pairs(chunk["text"])
            found, feature_idx = search_sorted(self.buckets, buckets)
            text_idx = text_idx[found].astype(np.min_scalar_type(len(chunk)))
            yield feature_idx[np.argsort(text_idx, kind="stable")], np.bincount(
                text_idx, minlength=len(chunk)
            )

    def values(self, feature_idx: np.ndarray, lengths: np.ndarray) -> SparseMatrix:
        text_idx = np.repeat(np.arange(len(lengths)), lengths)
        is_discriminative = self.telling[feature_idx]
        common_counts = np.maximum(
            np.bincount(text_idx[~is_discriminative], minlength=len(lengths)), 1
        )
        values = np.where(is_discriminative, 1, (common_counts**-0.5)[text_idx])
        return SparseMatrix(
            text_idx, feature_idx, values, (len(lengths), len(self.buckets))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with one entry per feature, serialized with the tasks that use it."""

    features: TermFeatures
    machine: FactorizationMachine

    def score(self, docs: DataFrame, score_col: str = "score") -> DataFrame:
        """Add ``score_col``, the probability of label 1, to ``docs``. It requires no shuffle and is never null."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            matrices = (
                self.features.values(*encoded) for encoded in self.features.held(texts)
            )
            return pa.array(
                np.concatenate(
                    [self.machine.probability(matrix) for matrix in matrices]
                )
            )

        return docs.withColumn(
            score_col, F.arrow_udf(predict_proba, "double")(sanitized_text())
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    rank: int = 8,
    steps: int = 500,
) -> ToxicityModel:
    """Train a model to predict ``label_col`` in ``labels`` on at most ``max_examples`` labelled documents.

    Term counting and feature selection run in Spark; each example's feature indices are then collected for training.
    Exact duplicates and most near-duplicates count as one example; otherwise every harmless word in a heavily duplicated
    toxic text would look discriminative. ``rank`` is the latent factor dimension, and 0 gives a linear model.
    """
    with scratch(docs.sparkSession) as persist:
        texts = persist(
            _drop_near_duplicates(
                sample_labelled_texts(docs, labels, label_col, max_examples)
            )
        )
        totals = texts.agg(F.count("*"), F.sum("label")).first()
        features = _select_features(persist(_count_texts_per_bucket(texts)), *totals)

        def encode_features(texts: pa.Array) -> pa.Array:
            rows = (
                row
                for feature_idx, lengths in features.held(texts)
                for row in np.split(feature_idx, np.cumsum(lengths)[:-1])
            )
            return pa.array(map(_compress_sorted_ints, rows), pa.binary())

        examples = collect_examples(
            texts, F.arrow_udf(encode_features, "binary")("text"), max_examples
        )

    def build_feature_matrix(batch: np.ndarray) -> SparseMatrix:
        rows = [
            _decompress_sorted_ints(examples["features"][idx].as_py()) for idx in batch
        ]
        return features.values(
            np.concatenate(rows), np.array([len(row) for row in rows])
        )

    penalties = np.where(features.telling, _TELLING_PENALTY, _COMMON_PENALTY)
    model = fit_factorization_machine(
        build_feature_matrix,
        examples["label"].to_numpy(),
        penalties,
        _FACTOR_PENALTY,
        rank,
        steps,
    )
    return ToxicityModel(features, model)


def _compress_sorted_ints(ascending: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted integers. The deltas are small, so each takes about one byte."""
    return zlib.compress(
        np.diff(ascending, prepend=0)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T.tobytes()
    )


def _decompress_sorted_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(4, -1)
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.int64)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Deduplicate examples by label and bottom-k sketch of shingle hashes, keeping the text that sorts first."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})])
        shingle_sets = (
            shingles
            for chunk in chunks
            for shingles in build_shingle_sets(chunk["text"], _SHINGLE_WORDS)
        )
        return pa.array(
            compute_fingerprints(
                shingles[:_SKETCH_SHINGLES] for shingles in shingle_sets
            )[0]
        )

    sketched = texts.withColumn("sketch", F.arrow_udf(compute_sketches, "long")("text"))
    return (
        sketched.groupBy("sketch", "label")
        .agg(F.min("text").alias("text"))
        .drop("sketch")
    )


def _get_bucket_text_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (bucket, text index) pairs in sorted order, as two parallel arrays."""
    num_texts = len(texts)
    term_keys, *stem_keys_by_length = (
        hash_to_range(tokens.hashes, NUM_BUCKETS) * num_texts + tokens.owners
        for tokens in tokenize_terms_and_stems(texts, STEM_BYTES)
    )
    stem_keys = np.sort(np.concatenate(stem_keys_by_length))
    repeated_keys = (
        stem_keys[1:][stem_keys[1:] == stem_keys[:-1]] + NUM_BUCKETS * num_texts
    )
    return np.divmod(
        distinct(np.concatenate([term_keys, stem_keys, repeated_keys])), num_texts
    )


def _count_texts_per_bucket(texts: DataFrame) -> DataFrame:
    """Return the document frequency (``texts``) and positive label count (``ones``) of each ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, 4 << 20):
            text_buckets, text_idx = _get_bucket_text_pairs(chunk["text"])
            buckets, inverse, counts = np.unique(
                text_buckets, return_inverse=True, return_counts=True
            )
            positives = np.bincount(
                inverse, chunk["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {"bucket": buckets, "texts": counts, "ones": positives}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "bucket long, texts long, ones long"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("texts").alias("texts"), F.sum("ones").alias("ones")
    )


def _select_features(
    counts: DataFrame, num_texts: int, num_positives: int | None
) -> TermFeatures:
    def log_likelihood(total: Column, positives: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / total)).otherwise(0)
            for n in (positives, total - positives)
        )

    doc_freq = F.col("texts")
    positives = F.col("ones")
    num_texts = F.lit(num_texts)
    num_positives = F.lit(num_positives or 0)
    split_log_likelihood = log_likelihood(doc_freq, positives) + log_likelihood(
        num_texts - doc_freq, num_positives - positives
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(num_texts, num_positives))
    flagged = counts.withColumn("telling", g_statistic >= _MIN_EVIDENCE)
    selected = flagged.filter(F.col("telling") | (doc_freq >= _MIN_TEXTS)).select(
        "bucket", "telling"
    )
    return TermFeatures(
        *(column.to_numpy() for column in selected.toArrow().sort_by("bucket").columns)
    )
