"""Presenting the Arrow batches of a task to Python code as one lazy sequence of tuples."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import closing
from datetime import timezone
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 10_000

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """A schema or its DDL text as a struct whose fields may all be null."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def make_record_factory(names: Sequence[str]) -> Callable[[Sequence], tuple]:
    """A function that turns values into a named tuple with these fields."""
    return namedtuple("Record", names, rename=True)._make


def map_tuples(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Generator[tuple, None, None]],
    schema: Schema,
) -> DataFrame:
    """Run the generator function ``transform`` over each partition of a table or stream.

    A task holds one batch of input and one of output at a time, however many rows it reads or yields.
    """
    struct = as_struct(schema)
    arrow_schema = to_arrow_schema(struct)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tuples = (
            row for batch in batches for row in zip(*map(_python_values, batch.columns))
        )
        with closing(transform(tuples)) as results:
            while chunk := list(islice(results, ROWS_PER_BATCH)):
                columns = zip(zip(*chunk, strict=True), arrow_schema, strict=True)
                yield pa.record_batch(
                    [pa.array(values, field.type) for values, field in columns],
                    schema=arrow_schema,
                )

    return rows.mapInArrow(run_task, struct)


def _python_values(column: pa.Array) -> list:
    """The column as a list. NumPy converts many times faster, for the types that it keeps exact."""
    if column.null_count == len(column):
        return [None] * len(column)
    if pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_timestamp(column.type) and column.type.tz:
        times = column.to_numpy(zero_copy_only=False).tolist()
        return [time and time.replace(tzinfo=timezone.utc) for time in times]
    if pa.types.is_list(column.type) and not column.null_count:
        items = _python_values(column.values)
        return [
            items[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    return column.to_pylist(maps_as_pydicts="strict")
