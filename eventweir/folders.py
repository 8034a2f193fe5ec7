"""File and directory utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing

import pyarrow.fs
from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"

# Use the v2 output committer so that each task commits its own files. With the default, an append also commits
# any task output left in the directory by an earlier append that crashed.
SAFE_APPEND_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all cluster nodes.

    Falls back to a temporary directory in local mode. On a cluster, it must be configured explicitly.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventweir-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted file system rather than distributed storage."""
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def resolve_arrow_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a PyArrow file system and path for Python tasks, which cannot access Spark's Hadoop file systems.

    Call this on the driver before the task starts: paths without a scheme are resolved using the active session.
    """
    fs, hadoop_path = _resolve_hadoop_path(SparkSession.active(), path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file":
        return pyarrow.fs.LocalFileSystem(), uri.getPath()
    return pyarrow.fs.FileSystem.from_uri(
        re.sub(r"\As3a://", "s3://", uri.toASCIIString())
    )


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
