"""Stream text lines to and from directories. LF, CR and CRLF are all treated as line terminators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.sinks.custom import make_sink_writer
from eventweir.sinks.text import LineFileSink
from eventweir.sources.text import read_lines, stream_lines
from eventweir.streaming.run import Run, resumable


@resumable
def text_folder_ingest(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Ingest the text files that arrive in ``data_dir`` and count the occurrences of each line.

    Each file is read once, even across restarts.
    """
    return _count_lines(
        run.to_files(stream_lines(spark, data_dir, run.files_per_batch), "lines")
    )


@resumable
def line_writer_sink(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write server log lines to text files through a custom sink, then read them back and count them."""
    output_dir = f"{run.output}/lines"
    lines = run.stream(data_dir, "server_log_lines").select("line_text")
    run.each_batch(
        lines, make_sink_writer(LineFileSink(output_dir), run.state("receipts"))
    )
    return _count_lines(read_lines(spark, output_dir)).withColumn(
        "line_bytes", F.octet_length("line_text").cast("long")
    )


def _count_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_text").agg(F.count("*").alias("copies"))
