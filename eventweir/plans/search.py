"""Binary search over sorted literals, using generated expressions instead of a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_array_sql(values: Sequence[int]) -> str:
    """Return SQL for a constant ``array<bigint>``. Encoding the values as one string keeps the plan small."""
    if not values:
        return "CAST(array() AS array<bigint>)"
    return f"CAST(split('{','.join(str(int(value)) for value in values)}', ',') AS array<bigint>)"


def with_boundary_rank(
    df: DataFrame,
    rank_column: str,
    search_key: Sequence[Column],
    boundaries: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Add ``rank_column``, the number of sorted ``boundaries`` less than or equal to the tuple ``search_key``.

    A search key whose first element is null gets rank 0.
    """
    if not boundaries:
        return df.withColumn(rank_column, F.lit(0))
    key_columns = [f"_probe_{i}" for i in range(len(search_key))]
    ranked_df = df.withColumns(
        {"_rank": F.lit(0), **dict(zip(key_columns, search_key))}
    )
    for power in reversed(range(len(boundaries).bit_length())):
        step = 1 << power
        # The current rank is a multiple of twice the step, so each boundary is needed in only one iteration.
        candidates = zip(*boundaries[step - 1 :: 2 * step])
        boundary_exprs = [
            f"get({long_array_sql(values)}, shiftright(_rank, {power + 1}))"
            for values in candidates
        ]
        condition = _tuple_le_sql(boundary_exprs, key_columns)
        ranked_df = ranked_df.withColumn(
            "_rank", F.expr(f"_rank + IF({condition}, {step}, 0)")
        )
    # The explode blocks predicate pushdown, which would double the size of a filter on the rank at each step.
    return ranked_df.withColumn(rank_column, F.explode(F.array("_rank"))).drop(
        "_rank", *key_columns
    )


def _tuple_le_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Return SQL for the lexicographic comparison ``left <= right`` of two tuples of expressions."""
    if len(left) == 1:
        return f"{left[0]} <= {right[0]}"
    return f"({left[0]} < {right[0]} OR {left[0]} = {right[0]} AND {_tuple_le_sql(left[1:], right[1:])})"
