"""Read directories of UTF-8 text files as ``line_text`` rows, preserving whitespace and empty lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.sources.tables import file_stream_reader


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of all files currently in the directory."""
    return spark.read.text(input_dir).toDF("line_text")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive. Files must be added to the directory atomically, e.g. by a move."""
    return file_stream_reader(spark, files_per_batch).text(input_dir).toDF("line_text")
