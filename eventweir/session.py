"""SparkSession factory with the default configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Successive micro-batches generate the same classes, but the default codegen cache is too small to hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "eventweir",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
