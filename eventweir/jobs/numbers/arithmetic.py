"""Map, filter, explode and aggregate jobs over a feed of integers."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.rows import flat_map_rows, map_rows
from eventweir.functions import measures as M
from eventweir.operators.transforms import first_match, explode_range_blocks
from eventweir.sinks.text import repartition_as_text
from eventweir.sources.tables import read_table
from eventweir.streaming.run import Run, resumable
from eventweir.streaming.running import RunningTotals


def even_number_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the number feed to even values and derive arithmetic columns from them."""
    return describe_evens(read_table(spark, data_dir, "number_feed"))


def describe_evens(numbers: DataFrame) -> DataFrame:
    """Filter a table or stream to even ``n`` and derive columns that cannot overflow for any 32-bit input."""
    return numbers.filter("n % 2 = 0").selectExpr(
        "seq",
        "n",
        "bigint(n) * 2 AS doubled",
        "abs(bigint(n)) AS magnitude",
        "greatest(n, 0) AS at_least_zero",
        "n % 3 AS remainder",
        "n / 3 AS third",
    )


@resumable
def numbers_expand_to_text(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, writers: int = 3
) -> DataFrame:
    """Write ``n`` and ``n + 1`` as text lines, one file per writer, then read them back and count each value."""
    values = (
        run.stream(data_dir, "number_feed")
        .dropna()
        .selectExpr("explode(array(n, bigint(n) + 1)) AS value")
    )
    sink = run.table("lines", format="text")
    run.each_batch(
        values,
        lambda batch, batch_id: sink.append(
            repartition_as_text(batch, "value", writers), batch_id
        ),
    )
    return _count_numbers(sink.read(), "value")


def fizzbuzz_label(n: Column) -> Column:
    """Return ``fizzbuzz``, ``fizz`` or ``buzz`` for multiples of 15, 3 or 5, otherwise ``n`` as a string.

    Null input returns null.
    """
    return first_match(
        {"fizzbuzz": n % 15 == 0, "fizz": n % 3 == 0, "buzz": n % 5 == 0},
        otherwise=n.cast("string"),
    )


@resumable
def fizzbuzz_file_sink(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    label: str = "fizzbuzz",
) -> DataFrame:
    """Stream numbers matching ``label`` to text files exactly once, then read them back and count each value."""
    matching = run.stream(data_dir, "number_feed").filter(
        fizzbuzz_label(F.col("n")) == label
    )
    return _count_numbers(
        run.to_files(matching.selectExpr("string(n) AS value"), "lines", format="text"),
        "n",
    )


@resumable
def parity_running_sum(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Compute a running sum keyed by parity and emit it for every number."""
    numbers = (
        run.stream(data_dir, "number_feed")
        .dropna()
        .selectExpr("seq", "n", "n % 2 = 0 AS is_even")
    )
    return run.append_each(
        numbers,
        "sums",
        RunningTotals(run, ["is_even"], ["seq"], {"running_sum": M.total("n")}),
    )


def custom_row_mapping(
    spark: SparkSession, data_dir: str, *, multiplier: int = 10
) -> DataFrame:
    """Scale each number with a custom map function whose multiplier is initialized once per task."""
    return scale_numbers(read_table(spark, data_dir, "number_feed"), multiplier)


def scale_numbers(numbers: DataFrame, multiplier: int) -> DataFrame:
    """Add a ``scaled`` column to a table or stream.

    The settings dict is a placeholder for any per-task resource that needs setup and teardown.
    """

    def scale_row(row: tuple, settings: dict) -> tuple:
        return row.seq, row.n, None if row.n is None else row.n * settings["multiplier"]

    schema = "seq bigint, n int, scaled bigint"
    return map_rows(
        numbers,
        scale_row,
        schema,
        setup=lambda: {"multiplier": multiplier},
        teardown=dict.clear,
    )


def numbers_range_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each number into all positive integers below it with a custom flat-map function."""
    return numbers_below(read_table(spark, data_dir, "number_feed"))


def numbers_below(numbers: DataFrame) -> DataFrame:
    """Expand each row of a table or stream into one ``(seq, value)`` row per integer in ``[1, n)``.

    Large ranges are split into blocks so that they are distributed across tasks.
    """

    def expand_block(row: tuple) -> Iterator[tuple[int, int]]:
        return zip(repeat(row.seq), range(row.block_first, row.block_last + 1))

    blocks = explode_range_blocks(numbers, F.col("n").cast("long") - 1).drop("n")
    return flat_map_rows(blocks, expand_block, "seq bigint, value int")


def _count_numbers(lines: DataFrame, name: str) -> DataFrame:
    return lines.groupBy(F.col("value").cast("long").alias(name)).agg(
        F.count("*").alias("copies")
    )
