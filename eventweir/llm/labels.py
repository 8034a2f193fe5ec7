"""Build a bounded sample of labelled texts for classifier training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.tables import doc_id, sanitized_text

MAX_EXAMPLES = 50_000


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_examples`` rows of ``labels``, sampled by a hash of ``doc_id``.

    Null ids and labels other than 0 or 1 are ignored. A document with both labels yields one example per label.
    """
    valid_labels = (
        labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_examples)
    )
    return (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(sanitized_text(), "label")
    )


def collect_examples(texts: DataFrame, features: Column, max_examples: int) -> pa.Table:
    """Collect ``features`` and ``label`` to the driver in a deterministic order, deduplicated by text and label."""
    examples = texts.select(
        F.xxhash64("text").alias("text_hash"), "label", features.alias("features")
    )
    return (
        examples.dropDuplicates(["text_hash", "label"])
        .orderBy("text_hash", "label")
        .limit(max_examples)
        .toArrow()
    )
