"""A durable log of a job's checkpoints, for monitoring."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir import folders
from eventweir.streaming.run import BEFORE_FIRST_BATCH, BatchStep, Run

_ENTRY_SCHEMA = (
    "checkpoint_id bigint, attempt string, status string, at_us bigint, "
    "input_rows bigint, first_position bigint, last_position bigint, error string"
)


class ProgressLog:
    """Records when each checkpoint starts and when it completes or is aborted, one small JSON file per entry.

    A checkpoint corresponds to one micro-batch and completes once the batch's output and state are persisted.
    ``position`` names the integer column that holds the input offset.
    """

    def __init__(self, run: Run, position: str, name: str = "progress"):
        self._spark = run.spark
        self._folder = f"{run.output}/{name}"
        self._position = position

    def watch(self, step: BatchStep) -> BatchStep:
        """Wrap ``step`` to write a log entry before and after each batch."""

        def process_with_logging(batch_df: DataFrame, batch_id: int) -> None:
            stats_df = batch_df.select(
                F.count("*").alias("input_rows"),
                F.min(self._position).alias("first_position"),
                F.max(self._position).alias("last_position"),
            )
            entry = {
                "checkpoint_id": batch_id,
                "attempt": uuid.uuid4().hex,
                **stats_df.first().asDict(),
            }
            self._record("started", entry)
            try:
                step(batch_df, batch_id)
            except Exception as error:
                self._record("aborted", {**entry, "error": repr(error)})
                raise
            self._record("completed", entry)

        return process_with_logging

    def read(self) -> DataFrame:
        """Return all entries. An attempt that crashed without a final status is marked aborted at the next attempt's start."""
        log_df = (
            self._spark.read.schema(_ENTRY_SCHEMA)
            .json(self._folder)
            .filter(F.col("checkpoint_id") != BEFORE_FIRST_BATCH)
        )
        next_entry = F.lead(F.struct("attempt", "at_us")).over(
            Window.partitionBy("checkpoint_id").orderBy("at_us")
        )
        crashed_df = log_df.withColumn("next", next_entry).filter(
            "status = 'started' AND next.attempt != attempt"
        )
        inferred_aborts_df = crashed_df.withColumns(
            {"status": F.lit("aborted"), "at_us": F.col("next.at_us")}
        ).drop("next")
        return (
            log_df.unionByName(inferred_aborts_df)
            .withColumn("at", F.timestamp_micros("at_us"))
            .drop("at_us")
        )

    def _record(self, status: str, entry: dict) -> None:
        line = json.dumps({**entry, "status": status, "at_us": time.time_ns() // 1000})
        folders.write_text(
            self._spark, f"{self._folder}/{entry['attempt']}-{status}.json", line + "\n"
        )
