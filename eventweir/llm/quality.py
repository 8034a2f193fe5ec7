"""Text quality scoring with a few interpretable rules over statistics that suit any space-delimited language."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.llm.arrays import find_run_offsets, unpack
from eventweir.llm.labels import MAX_EXAMPLES, collect_examples, sample_labelled_texts
from eventweir.llm.rules import RuleEnsemble, fit_rules
from eventweir.llm.tables import make_temp_column_names, text_or_empty
from eventweir.llm.words import tokenize_whitespace, chunk_text_batches

# Each character class yields one statistic: its fraction of the text's non-whitespace bytes.
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "pause_share": ".,;:",
    "exclamation_share": "!?",
    "markup_share": "<>[]{}|\\/=_",
    "symbol_share": "#$%&*+@^~",
}
STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a non-null text. All fields are 0 if the text has no words."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_statistics(chunk["text"])
                for chunk in chunk_text_batches([pa.record_batch({"text": texts})])
            ]
        )

    # Marked nondeterministic so the optimiser does not inline the UDF into a filter on its result and run it twice.
    return F.arrow_udf(
        compute_batch, ", ".join(f"{name} double" for name in STATISTICS)
    ).asNondeterministic()(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> RuleEnsemble:
    """Fit a rule ensemble to predict ``labels[label_col]`` from at most ``max_examples`` labelled documents."""
    texts = sample_labelled_texts(docs, labels, label_col, max_examples)
    examples = collect_examples(texts, text_statistics(F.col("text")), max_examples)
    features = {
        name: pc.struct_field(examples["features"], name).to_numpy()
        for name in STATISTICS
    }
    return fit_rules(features, examples["label"].to_numpy())


def with_quality_score(
    docs: DataFrame, rules: RuleEnsemble, score_col: str = "score"
) -> DataFrame:
    """Add the predicted probability of label 1 as ``score_col``. The score is never null and needs no shuffle."""
    (stats_col,) = make_temp_column_names(docs.withColumn(score_col, F.lit(0)), 1)
    stats_df = docs.withColumn(stats_col, text_statistics(text_or_empty()))
    return stats_df.withColumn(score_col, rules.probability(stats_col)).drop(stats_col)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words, (data, offsets) = tokenize_whitespace(texts), unpack(texts, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(data[start:stop], minlength=256)
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    word_bytes = np.diff(offsets) - byte_counts[
        :, list(string.whitespace.encode())
    ].sum(axis=1)
    text_indices, inverse_word_counts, (trigrams, is_complete) = (
        words.owners,
        1 / np.maximum(words.counts, 1),
        words.ngrams(3),
    )
    columns = [
        words.counts.astype(np.float64),
        word_bytes * inverse_word_counts,
        words.counts / (byte_counts[:, ord("\n")] + 1),
        *_count_repeats(words.hashes, text_indices, len(texts)) * inverse_word_counts,
        *_count_repeats(trigrams[is_complete], text_indices[is_complete], len(texts))
        * inverse_word_counts,
        *(
            byte_counts[:, list(chars.encode())].sum(axis=1) / np.maximum(word_bytes, 1)
            for chars in _CHARACTER_CLASSES.values()
        ),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count repeats (occurrences after the first) per text, both in total and for the most frequent hash."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    run_offsets = find_run_offsets(keys)
    run_text_indices = keys[run_offsets[:-1]] >> 40
    run_repeats = np.diff(run_offsets) - 1
    repeats = np.zeros((2, num_texts), dtype=np.int64)
    np.add.at(repeats[0], run_text_indices, run_repeats)
    np.maximum.at(repeats[1], run_text_indices, run_repeats)
    return repeats
