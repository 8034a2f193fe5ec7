"""Batch and streaming readers for Parquet feeds with declared schemas.

``data_dir`` is a directory containing one ``<feed>.parquet`` file or directory per feed. For a job with a single
feed, it may also point directly to that feed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from eventweir import folders
from eventweir.schemas import SCHEMAS


def feed_path(data_dir: str, feed: str) -> str:
    """Return the storage path of ``feed``."""
    data_dir = str(data_dir).rstrip("/")
    file_name = f"{feed}.parquet"
    return (
        data_dir
        if data_dir.rpartition("/")[2] == file_name
        else f"{data_dir}/{file_name}"
    )


def read_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the feed's current contents as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[feed]).parquet(feed_path(data_dir, feed))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a reader that accepts files of any age. By default, Spark skips files a week older than the newest seen."""
    reader = spark.readStream.option("maxFileAge", "1000000d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_stream(
    spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed, reading each file once, oldest first, and filling in missing ingestion timestamps.

    Without ``files_per_batch``, all pending files form one micro-batch, so their order does not matter.
    """
    path = feed_path(data_dir, feed)
    if folders.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    stream = (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[feed]).parquet(path)
    )
    return with_ingest_timestamp(stream) if "ingest_ts" in stream.columns else stream


def read_stored_types(spark: SparkSession, data_dir: str, feed: str) -> dict[str, str]:
    """Return the column types stored in the feed's files, excluding ``ingest_ts``, or ``{}`` if there are no files."""
    try:
        return dict(
            spark.read.parquet(feed_path(data_dir, feed)).drop("ingest_ts").dtypes
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return {}
        raise


def with_ingest_timestamp(df: DataFrame) -> DataFrame:
    """Fill a missing or null ``ingest_ts`` with the micro-batch timestamp, which is stable across replays."""
    now = F.current_timestamp()
    return df.withColumn(
        "ingest_ts", F.coalesce("ingest_ts", now) if "ingest_ts" in df.columns else now
    )
