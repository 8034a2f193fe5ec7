"""Job entry points that take ``(spark, data_dir)`` and run the corpus operators with production parameters.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``conversations`` and
``embeddings``. Each job reports on its full input table, with digests in place of large texts and token ids.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.llm.decontamination import build_contamination_report, find_contamination
from eventweir.llm.jaccard import find_jaccard_clusters
from eventweir.llm.language_model import train_language_model
from eventweir.llm.licenses import scan_licenses
from eventweir.llm.line_dedup import LineIndex
from eventweir.llm.packing import pack_pieces
from eventweir.llm.quality import fit_quality_model, with_quality_score
from eventweir.llm.rules import RuleEnsemble
from eventweir.llm.tables import doc_id, text_or_empty
from eventweir.llm.tokens import tokenize_and_split
from eventweir.llm.top_k import quantize, top_k_search
from eventweir.llm.toxicity import fit_toxicity_model


class Fold(NamedTuple):
    """A holdout fold: documents where ``crc32(str(doc_id)) % folds == remainder``. Null ids belong to no fold."""

    folds: int
    remainder: int

    def held_out(self) -> Column:
        return (
            (F.crc32(F.col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.remainder)
            .alias("held_out")
        )


LANGUAGE_MODEL_FOLD = Fold(7, 2)
TOXICITY_FOLD = Fold(5, 0)
QUALITY_FOLD = Fold(4, 2)
MIN_TOXICITY, MIN_QUALITY = 0.5, 0.7
SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``.

    Corpus rows are large, so this also caps the session's Arrow batch size unless a limit is already set.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        doc_id(), text_or_empty()
    )
    deduplicated = (
        LineIndex(spark)
        .insert(docs)
        .deduplicate(docs.withColumn("n_lines", F.size(F.split("text", "\n"))))
    )
    count_cols = F.col("n_lines").cast("long"), F.size("dropped").cast("long").alias(
        "n_dropped"
    )
    return deduplicated.select(
        "doc_id", *count_cols, F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with half of a benchmark item in any order, or 13 consecutive words of it, and report the item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bigram and unigram log probabilities under a model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = LANGUAGE_MODEL_FOLD.held_out()
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on the labels of 4/5 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(doc_id(), "text")
    model = fit_toxicity_model(
        docs,
        read_corpus_table(spark, data_dir, "labels").filter(~TOXICITY_FOLD.held_out()),
    )
    return _select_predictions(model.score(docs), TOXICITY_FOLD, MIN_TOXICITY)


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality rule ensemble on the labels of 3/4 of the corpus."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~QUALITY_FOLD.held_out()
    )
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using ``quality_rules``."""
    docs = read_corpus_table(spark, data_dir, "documents").select(doc_id(), "text")
    return _select_predictions(
        with_quality_score(docs, quality_rules(spark, data_dir)),
        QUALITY_FOLD,
        MIN_QUALITY,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license text or notice found in a document, with its position and any missing or added words."""
    findings = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return findings.withColumns(
        {name: F.array_join(name, " ") for name in ("missing", "added")}
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking documents with word-trigram Jaccard similarity >= 0.9."""
    clusters = find_jaccard_clusters(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, with a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID, by_words=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _select_predictions(scored: DataFrame, fold: Fold, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", fold.held_out(), "score", predicted)
