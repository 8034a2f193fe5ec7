"""Running counts per category, for categories that are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.operators.running import with_running_aggregates
from eventweir.plans.pieces import SPLIT_COLUMN, plan_hot_key_splits


def running_category_counts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    category_col: str,
    *,
    carried: DataFrame | None = None,
    max_columns: int = 16,
) -> DataFrame:
    """For each row, compute the key's running count of every value in the non-null ``category_col``.

    Returns the keys, the ``order_by`` columns and ``tally``, an array of (``category``, ``occurrences``) structs
    sorted by category. ``carried`` holds the keys, the category column and ``occurrences`` of earlier rows. Up to
    ``max_columns`` categories are pivoted to one count column each, which is fastest; above that, long format is used.
    """
    df = df.select(*keys, *order_by, category_col)
    categories_df = (
        df.select(category_col)
        if carried is None
        else df.select(category_col).union(carried.select(category_col))
    )
    categories = [
        value
        for (value,) in categories_df.distinct()
        .orderBy(category_col)
        .limit(max_columns + 1)
        .collect()
    ]
    if not 0 < len(categories) <= max_columns:
        return _category_counts_long_format(df, keys, order_by, category_col, carried)

    conditions = {
        f"_tally_{index}": F.equal_null(category_col, F.lit(value))
        for index, value in enumerate(categories)
    }
    if carried is not None:
        carried = carried.withColumns(
            {
                name: F.when(condition, F.col("occurrences"))
                for name, condition in conditions.items()
            }
        )
    counts_df = with_running_aggregates(
        df,
        keys,
        order_by,
        {name: M.count(condition) for name, condition in conditions.items()},
        carried=carried,
    )
    entries = [
        F.struct(F.lit(value).alias("category"), F.col(name).alias("occurrences"))
        for name, value in zip(conditions, categories)
    ]
    category_counts = F.filter(F.array(*entries), lambda entry: entry.occurrences > 0)
    return counts_df.select(*keys, *order_by, category_counts.alias("tally"))


def _category_counts_long_format(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    category_col: str,
    carried: DataFrame | None,
) -> DataFrame:
    """Compute ``running_category_counts`` for any number of categories, at a cost proportional to the output size."""
    splits = plan_hot_key_splits(df, keys, order_by)
    split_keys = [*keys, SPLIT_COLUMN]
    counts_df = splits.assign(df).select(
        *split_keys, *order_by, category_col, F.lit(1).alias("occurrences")
    )
    if carried is not None:
        counts_df = counts_df.unionByName(
            carried.withColumn(SPLIT_COLUMN, F.lit(0)), allowMissingColumns=True
        )
    if splits.cuts:
        grouped_by_split = counts_df.filter(splits.is_split()).groupBy(
            *split_keys, category_col
        )
        totals_df = grouped_by_split.agg(F.sum("occurrences").alias("occurrences"))
        seeds_df = _category_count_entries(
            totals_df, keys, [SPLIT_COLUMN], category_col, exclusive=True
        )
        counts_df = counts_df.unionByName(seeds_df.distinct(), allowMissingColumns=True)
    entries_df = _category_count_entries(
        counts_df, split_keys, order_by, category_col, exclusive=False
    ).filter(F.isnotnull(order_by[0]))
    category_counts = F.sort_array(
        F.collect_list(F.struct(F.col(category_col).alias("category"), "occurrences"))
    )
    return (
        entries_df.groupBy(*split_keys, *order_by)
        .agg(category_counts.alias("tally"))
        .drop(SPLIT_COLUMN)
    )


def _category_count_entries(
    counts_df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    category_col: str,
    exclusive: bool,
) -> DataFrame:
    """Return one running count per input row and category seen so far. Seed rows emit only their own category."""
    seen_categories = F.collect_set(category_col).over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    output_categories = F.when(F.isnull(order_by[0]), F.array(category_col)).otherwise(
        seen_categories
    )
    exploded_df = counts_df.withColumn("_seen", output_categories).withColumn(
        "_seen", F.explode("_seen")
    )
    window_spec = Window.partitionBy(*partition_by, "_seen").orderBy(*order_by)
    if exclusive:
        window_spec = window_spec.rangeBetween(Window.unboundedPreceding, -1)
    occurrences = F.sum(
        F.when(F.equal_null(category_col, "_seen"), F.col("occurrences"))
    ).over(window_spec)
    running_counts_df = exploded_df.select(
        *partition_by,
        *order_by,
        F.col("_seen").alias(category_col),
        occurrences.alias("occurrences"),
    )
    return running_counts_df.filter("occurrences IS NOT NULL")
