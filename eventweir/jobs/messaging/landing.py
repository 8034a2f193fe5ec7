"""Use topics as the input feeds of any streaming job.

A dedicated query writes each topic exactly once to ``landed/<feed>`` under the run's output directory, and the job
streams the valid rows from there. Each topic thus has a single consumer, and invalid messages retain their payload.
Cart events and people are encoded as comma-separated fields; all other feeds are encoded as JSON objects.

Topics guarantee ordering only within a partition, so the job processes batches in the order in which they land.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweir.jobs.messaging.payloads import STATUS_OK, POSITION_COLUMNS, decode_feed
from eventweir.schemas import SCHEMAS
from eventweir.sources.tables import file_stream_reader
from eventweir.sources.topics import Topic, read_topic
from eventweir.streaming.run import Run


@contextmanager
def fed_from_topics(
    run: Run, data_dir: str, topics: Mapping[str, Topic]
) -> Iterator[Run]:
    """Yield a copy of ``run`` that reads each named feed from its topic.

    In a live run, the landing queries keep running until the context exits. If set, the run's
    ``messages_per_batch`` limits the number of rows per topic in each of the job's batches.
    """
    streams = dict(run.streams)
    upstream = list(run.upstream)
    with ExitStack() as query_stack:
        for feed, topic in topics.items():
            messages = read_topic(
                run.spark, topic, data_dir, run.files_per_batch, run.messages_per_batch
            )
            decoded = decode_feed(
                messages if topic.broker else messages.dropDuplicates(POSITION_COLUMNS),
                feed,
            )
            landed = decoded.withColumn(
                "payload", F.when(F.col("status") != STATUS_OK, F.col("payload"))
            )
            writer = landed.writeStream.options(
                path=_folder(run, feed), maxRecordsPerFile=run.messages_per_batch or 0
            )

            landing_run = replace(run, checkpoint=f"{run.checkpoint}/landing/{feed}")
            replace(landing_run, live=False).of_job(
                "landing", {"topic": topic.name}
            ).execute(writer)
            if run.live and not run.read_only:
                upstream.append(query_stack.enter_context(landing_run.started(writer)))

            reader = file_stream_reader(
                run.spark, 1 if run.messages_per_batch else run.files_per_batch
            ).schema(landed.schema)
            valid_rows = reader.parquet(_folder(run, feed)).filter(
                F.col("status") == STATUS_OK
            )
            streams[feed] = valid_rows.select(*StructType.fromDDL(SCHEMAS[feed]).names)
        yield replace(
            run,
            streams=streams,
            upstream=upstream,
            any_order=run.any_order or bool(topics),
        )


def quarantined(run: Run, feed: str) -> DataFrame:
    """Return the partition, offset, raw ``payload`` and ``status`` of each invalid message in the feed."""
    reader = run.spark.read.schema(
        "partition_id bigint, log_offset bigint, payload binary, status string"
    )
    return reader.parquet(_folder(run, feed)).filter(F.col("status") != STATUS_OK)


def _folder(run: Run, feed: str) -> str:
    return f"{run.output}/landed/{feed}"
