"""Corpus pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve their input columns, regardless of name, and empty input
always produces empty output. Stage logic depends only on ``doc_id`` and ``text``, both of which are nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.decontamination import find_contamination, drop_contaminated_docs
from eventweir.llm.jaccard import keep_cluster_representatives, find_jaccard_clusters
from eventweir.llm.jobs import (
    MIN_QUALITY,
    packing_plan,
    quality_rules,
    read_corpus_table,
)
from eventweir.llm.line_dedup import LineIndex
from eventweir.llm.quality import with_quality_score
from eventweir.llm.tables import make_temp_column_names, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using rules learned from the labeled documents. Null text is scored as empty."""
    (score_col,) = make_temp_column_names(docs, 1)
    return (
        with_quality_score(docs, quality_rules(spark, sf_dir), score_col)
        .filter(F.col(score_col) >= MIN_QUALITY)
        .drop(score_col)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents. Preserves all rows and recomputes ``n_chars``."""
    deduplicated_df = LineIndex(spark).insert(docs).deduplicate(docs, dropped=None)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster. Texts with no words are kept; duplicate rows are kept once."""
    return keep_cluster_representatives(
        docs,
        find_jaccard_clusters(docs, shingle_words=5, threshold=0.8, count_links=False),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing half of a benchmark item or 13 consecutive words of one. Null and empty texts are kept."""
    return drop_contaminated_docs(
        docs, find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text contributes only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
