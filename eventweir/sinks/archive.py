"""An archive partitioned by event date and loaded incrementally by arrival date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir import folders
from eventweir.functions.time import DAY, EPOCH, micros, utc_date


@dataclass(frozen=True)
class DailyArchive:
    """A Parquet table stored as ``folder/event_date=<UTC date of event_time>``. ``key`` must be unique and non-null."""

    folder: str
    schema: StructType
    key: str = "seq"
    event_time: str = "ts"
    arrival_time: str = "ingest_ts"

    def load(self, rows: DataFrame, first: date, last: date) -> None:
        """Append rows that arrived between ``first`` and ``last`` inclusive, skipping those already archived.

        Writes are append-only, so late rows are added to old partitions without rewriting them. Loads are idempotent
        and may cover overlapping dates, but must not run concurrently. Rerun a failed load to complete it.
        """
        start = F.timestamp_micros(F.lit(micros(first - EPOCH.date())))
        end = F.timestamp_micros(F.lit(micros(last - EPOCH.date() + DAY)))
        in_range = (F.col(self.arrival_time) >= start) & (
            F.col(self.arrival_time) < end
        )
        incoming_df = rows.filter(in_range).withColumns(
            {
                "event_date": utc_date(self.event_time),
                "arrival_date": utc_date(self.arrival_time),
            }
        )
        if folders.glob_paths(rows.sparkSession, self.folder):
            existing_df = self.read(rows.sparkSession).filter(
                F.col("arrival_date").between(utc_date(start), utc_date(end))
            )
            incoming_df = incoming_df.join(existing_df, self.key, "left_anti")
        # Rebalance to avoid small files while still splitting dates that are too large for one task.
        writer = incoming_df.hint("rebalance", "event_date").write.options(
            **folders.SAFE_APPEND_OPTIONS
        )
        writer.parquet(self.folder, mode="append", partitionBy="event_date")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the archive, including the ``arrival_date`` and ``event_date`` columns."""
        schema = (
            StructType(list(self.schema))
            .add("arrival_date", "date")
            .add("event_date", "date")
        )
        return spark.read.schema(schema).parquet(self.folder)
