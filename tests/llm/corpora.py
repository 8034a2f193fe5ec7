"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Docs = list[tuple[int | None, str | None]]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key",
    "_spare0",
    "_SPARE1",
    "size",
    "label",
    "node",
    "first",
    "shard",
    "length",
    "item",
    "a.b`c",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(num_partitions)


def make_documents_df(spark: SparkSession, rows: Docs) -> DataFrame:
    """Build a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return table(spark, rows, "doc_id long, text string").withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edge_case_documents() -> Docs:
    """Return documents with nulls, empty and blank text, a very long text and word, duplicates and extreme IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\v\f\r "),
        (None, "a document without an id"),
        (None, None),
        (-4, "the very same row twice"),
        (-4, "the very same row twice"),
        (-5, "one id with a first text"),
        (-5, "and the same id with another"),
        (-(2**63), "Ünïcödé İ ΣΑΣ 😀 é 漢字かな \x00 nul\x1cseparator"),
        (2**63 - 1, "x" * 30_000),
        (-6, " ".join(random_words(random.Random(0), 180_000))),
    ]


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def run_sql(data_dir: str, table_name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
