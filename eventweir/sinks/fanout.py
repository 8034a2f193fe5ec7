"""Fan-out and routing of a stream to multiple sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.custom.rows import with_route
from eventweir.sinks.tables import BatchTable
from eventweir.streaming.run import BatchStep, Run, reading_once


def fan_out(*sinks: BatchStep) -> BatchStep:
    """Return a step that reads each micro-batch once and writes the same rows to every sink."""

    @reading_once
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for sink in sinks:
            sink(batch_df, batch_id)

    return write_batch


def filtered_table_sink(
    table: BatchTable, condition: Column, columns: Sequence[str]
) -> BatchStep:
    """Return a sink that filters by ``condition`` and appends the selected ``columns`` to ``table``."""
    return lambda batch_df, batch_id: table.append(
        batch_df.filter(condition).select(*columns), batch_id
    )


def console_sink(
    max_rows: int | None = None, write: Callable[[str], None] = print
) -> BatchStep:
    """Return a sink whose tasks pass rows to ``write`` as JSON lines, printing to the executor logs by default.

    If ``max_rows`` is set, the driver writes at most that many rows per micro-batch instead.
    """

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            write("\n".join(record_batch[0].to_pylist()))
            yield record_batch.slice(0, 0)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        json_df = batch_df.select(F.to_json(F.struct("*")).alias("line"))
        if max_rows is None:
            json_df.mapInArrow(write_partition, json_df.schema).write.save(
                format="noop", mode="append"
            )
        else:
            write(
                "\n".join(
                    [f"Batch {batch_id}", *(line for (line,) in json_df.take(max_rows))]
                )
            )

    return write_batch


def write_outputs(
    stream_df: DataFrame,
    run: Run,
    build_outputs: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> dict[str, DataFrame]:
    """Apply ``build_outputs`` to each micro-batch and append each named output to the table of the same name.

    The input is read once. Each output has its own schema, and an input row may produce any number of records in
    any output. For Python logic, build the output with ``flat_map_rows``. Returns the written tables by name.
    """
    tables = {name: run.table(name) for name in build_outputs(stream_df)}

    @reading_once
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for name, output_df in build_outputs(batch_df).items():
            tables[name].append(output_df, batch_id)

    run.each_batch(stream_df, write_batch)
    return {name: table.read() for name, table in tables.items()}


def write_routes(
    stream_df: DataFrame, run: Run, routing_rule: Column | Callable[[tuple], str]
) -> DataFrame:
    """Write each row, unchanged and exactly once, to the ``routes/route=<name>`` partition chosen by ``routing_rule``.

    Returns all written rows, including the ``route`` column.
    """
    return run.to_files(
        with_route(stream_df, routing_rule), "routes", partition_by=["route"]
    )


def read_route(run: Run, route: str) -> DataFrame:
    """Read one route written by ``write_routes``, scanning only that partition's committed files."""
    return (
        run.spark.read.parquet(f"{run.output}/routes")
        .filter(F.col("route") == route)
        .drop("route")
    )
