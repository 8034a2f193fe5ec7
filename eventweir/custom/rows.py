"""Row-level user-defined functions for tables and streams. Functions take named tuples and return plain tuples."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from eventweir.custom.records import Schema, map_tuples, make_record_factory


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    schema: Schema,
    *,
    setup: Callable[[], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``func`` to each row, producing zero or more output rows.

    ``setup`` runs once per task. Its return value is passed to ``func`` as the second argument, and finally to
    ``teardown``, which runs even if the task fails.
    """
    columns = df.columns

    def flat_map_partition(tuples):
        resource = setup() if setup else None
        extra_args = (resource,) if setup else ()
        try:
            for row in map(make_record_factory(columns), tuples):
                yield from func(row, *extra_args)
        finally:
            if teardown:
                teardown(resource)

    return map_tuples(df, flat_map_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[..., tuple],
    schema: Schema,
    *,
    setup: Callable[[], Any] | None = None,
    teardown: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Apply ``func`` to each row, producing exactly one output row. Otherwise behaves like ``flat_map_rows``."""
    return flat_map_rows(
        df, lambda *args: (func(*args),), schema, setup=setup, teardown=teardown
    )


def with_route(df: DataFrame, router: Column | Callable[[tuple], str]) -> DataFrame:
    """Add a ``route`` column naming each row's output. An expression runs in the JVM; a callable receives the row."""
    if isinstance(router, Column):
        return df.withColumn("route", router)
    return map_rows(
        df,
        lambda row: (*row, router(row)),
        StructType(list(df.schema)).add("route", "string"),
    )
