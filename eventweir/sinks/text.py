"""Text file output with one line per row."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.folders import resolve_arrow_filesystem
from eventweir.sinks.custom import RecordSink

_BYTE_ORDER_MARK = "\ufeff"
_BUFFER_BYTES = 1 << 20


def repartition_as_text(df: DataFrame, column: str, num_partitions: int) -> DataFrame:
    """Cast ``column`` to string and repartition evenly for Spark's text format, which writes one file per partition."""
    return df.select(F.col(column).cast("string").alias("value")).repartition(
        num_partitions
    )


class LineFileSink(RecordSink):
    """Writes each record's first field and a newline to UTF-8 files, one file per task.

    Files are staged in a hidden subdirectory and moved to ``output_dir`` on commit, so writers never interleave
    lines and failed or duplicate task attempts leave no visible output.
    """

    def __init__(self, output_dir: str):
        self._files, self._folder = resolve_arrow_filesystem(output_dir)
        self._files.create_dir(f"{self._folder}/_pending")

    def open(self, batch_id: int, partition_id: int) -> None:
        self._name = f"lines-{batch_id}-{partition_id}-{uuid.uuid4().hex}.txt"
        self._file = self._files.open_output_stream(
            self._pending(self._name), buffer_size=_BUFFER_BYTES
        )
        self._is_empty = True

    def write(self, row: tuple) -> None:
        if self._is_empty and row[0].startswith(_BYTE_ORDER_MARK):
            # Readers strip one leading BOM, so write an extra one to preserve the BOM in the data.
            self._file.write(_BYTE_ORDER_MARK.encode())
        self._file.write((row[0] + "\n").encode())
        self._is_empty = False

    def close(self, error: BaseException | None) -> str:
        self._file.close()
        if error is not None:
            self._files.delete_file(self._pending(self._name))
        return self._name

    def commit(self, commit_message: str) -> None:
        if not self._files.get_file_info(f"{self._folder}/{commit_message}").is_file:
            self._files.move(
                self._pending(commit_message), f"{self._folder}/{commit_message}"
            )

    def _pending(self, file_name: str) -> str:
        return f"{self._folder}/_pending/{file_name}"
