"""Running aggregates with one result per input row, computed per key or over a whole feed.

``order_by`` names non-null integer or timestamp columns that define a total order within each key. Null keys
form their own group. Hot keys, and the global key used for a whole feed, are split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.functions.time import micros
from eventweir.plans.pieces import (
    SPLIT_COLUMN,
    TASK_COLUMN,
    HotKeySplits,
    plan_hot_key_splits,
)

# True for input rows, false for carried state rows and null for seed rows.
_OWN = "_own"
_GLOBAL_KEY = "_whole_feed"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: M.Measures | Sequence[M.Measures],
    *,
    carried: DataFrame | None = None,
    exclusive: bool = False,
    pieces: HotKeySplits | None = None,
) -> DataFrame:
    """Add one column per measure, aggregated over the key's rows up to the current row.

    ``exclusive`` excludes the current row, giving null for a key's first row. ``carried`` holds the state (keys
    and measures) of the data preceding ``df``. The rows are shuffled once; each split of a hot key starts from a
    seed row that aggregates the preceding splits. Pass ``pieces`` to reuse a split plan for the same rows.

    ``measures`` may be a list of stages, where later stages reference the columns of earlier ones. All stages share
    the shuffle and sort; only hot key rows need an extra pass per stage to compute the seeds.
    """
    if not keys:
        df = _with_global_key(df)
        carried = None if carried is None else _with_global_key(carried)
        return with_running_aggregates(
            df, [_GLOBAL_KEY], order_by, measures, carried=carried, exclusive=exclusive
        ).drop(_GLOBAL_KEY)

    pieces = pieces or plan_hot_key_splits(df, keys, order_by)
    stages = [measures] if isinstance(measures, Mapping) else measures or [{}]
    contributions = {
        _contribution_column(stage_index, name): F.col(name)
        for stage_index, stage in enumerate(stages)
        for name in stage
    }
    split_df = _with_contributions(
        pieces.assign(df).withColumn(_OWN, F.lit(True)), 0, stages[0]
    )
    if carried is not None:
        state_cols = {SPLIT_COLUMN: F.lit(0), _OWN: F.lit(False), **contributions}
        split_df = split_df.unionByName(
            carried.withColumns(state_cols).select(*keys, *state_cols),
            allowMissingColumns=True,
        )
    if pieces.cuts:
        split_df = _partition_with_seeds(split_df, pieces, order_by, stages, exclusive)
    return (
        _scan(split_df, pieces, order_by, stages, exclusive)
        .filter(_OWN)
        .drop(_OWN, SPLIT_COLUMN, TASK_COLUMN, *contributions)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_by`` and ``columns`` values of the key's preceding row, if any."""
    return with_running_aggregates(
        df,
        keys,
        order_by,
        {"previous": M.maximum(F.struct(*order_by, *columns))},
        exclusive=True,
    )


def compute_rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    seq_col: str,
    duration: timedelta,
    sums: Mapping[str, Column],
    *,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """For each row, sum the key's rows up to and including it that are less than ``duration`` older.

    Rows are ordered by ``time``, then ``seq_col``. Returns the keys, ``seq_col``, one column per non-null
    expression in ``sums``, and ``oldest``, the sequence number of the first row still in the window. ``earlier``
    holds preceding rows, which contribute to the sums but produce no output rows.

    A sliding window frame would recompute the sum for every row. Instead, each row emits an arrival and an expiry
    event, and a single scan in reverse time order adds its value at expiry and subtracts it at arrival.
    """
    arrival_us = F.unix_micros(time)

    def build_event(
        time_us: Column, is_arrival: bool, deltas: Mapping[str, Column]
    ) -> Column:
        # Bitwise NOT reverses the sort order. In forward time, expiry precedes arrival at the same timestamp.
        return F.struct(
            F.bitwise_not(time_us).alias("_back_time"),
            F.lit(0 if is_arrival else 1).alias("_is_expiry"),
            F.bitwise_not(seq_col).alias("_back_seq"),
            *(
                delta.cast("long").alias(f"_amount_{name}")
                for name, delta in deltas.items()
            ),
        )

    expiry = build_event(arrival_us + micros(duration), False, sums)
    arrival = build_event(
        arrival_us, True, {name: -amount.cast("long") for name, amount in sums.items()}
    )
    events_df = df.select(*keys, F.inline(F.array(arrival, expiry)))
    if earlier is not None:
        events_df = events_df.unionByName(
            earlier.select(*keys, F.inline(F.array(expiry)))
        )

    measures = {name: M.total(f"_amount_{name}") for name in sums}
    measures["_next_expiry"] = M.maximum(
        F.expr("IF(_is_expiry = 1, struct(_back_time, _back_seq), NULL)")
    )
    running_df = with_running_aggregates(
        events_df,
        keys,
        ["_back_time", "_is_expiry", "_back_seq"],
        measures,
        exclusive=True,
    )
    return running_df.filter("_is_expiry = 0").select(
        *keys,
        F.bitwise_not("_back_seq").alias(seq_col),
        *sums,
        F.bitwise_not("_next_expiry._back_seq").alias("oldest"),
    )


def _with_global_key(df: DataFrame) -> DataFrame:
    """Add a constant key so that the whole feed can be split like any hot key.

    Only the per-split totals, one row each, are processed in a single task. The optimiser would remove a plain
    literal, and Spark would then warn in every micro-batch that all data is moving to a single partition.
    """
    return df.withColumn(_GLOBAL_KEY, F.expr("explode(array(0))"))


def _partition_with_seeds(
    split_df: DataFrame,
    pieces: HotKeySplits,
    order_by: Sequence[str],
    stages: Sequence[M.Measures],
    exclusive: bool,
) -> DataFrame:
    """Repartition the rows, adding a seed row to each hot key split that aggregates the preceding splits."""
    hot_df = split_df.filter(pieces.is_split())
    group_cols = [*pieces.keys, SPLIT_COLUMN]
    if len(stages) > 1:
        # The last stage's contributions depend on the output of earlier stages, so those must be seeded first.
        hot_df = _scan(
            _partition_with_seeds(hot_df, pieces, order_by, stages[:-1], exclusive),
            pieces,
            order_by,
            stages,
            exclusive,
        )
        hot_df = hot_df.dropna(subset=_OWN)
        group_cols = [*group_cols, TASK_COLUMN]
    measure_by_col = {
        _contribution_column(stage_index, name): measure
        for stage_index, stage in enumerate(stages)
        for name, measure in stage.items()
    }
    totals_df = hot_df.groupBy(*group_cols).agg(*M.merge_exprs(measure_by_col))
    preceding_window = _running_window_spec(pieces.keys, [SPLIT_COLUMN], exclusive=True)
    seeds_df = totals_df.withColumns(
        {
            col_name: measure.fold(col_name).over(preceding_window)
            for col_name, measure in measure_by_col.items()
        }
    )
    return pieces.spread(
        split_df.unionByName(seeds_df.drop(TASK_COLUMN), allowMissingColumns=True)
    )


def _scan(
    split_df: DataFrame,
    pieces: HotKeySplits,
    order_by: Sequence[str],
    stages: Sequence[M.Measures],
    exclusive: bool,
) -> DataFrame:
    """Compute each stage's running aggregates per split. The input must include the first stage's contributions."""
    # Seed rows have null ordering columns, so they sort first.
    window_spec = _running_window_spec(
        (
            [*pieces.keys, SPLIT_COLUMN, TASK_COLUMN]
            if pieces.cuts
            else [*pieces.keys, SPLIT_COLUMN]
        ),
        order_by,
        exclusive,
    )
    for stage_index, stage in enumerate(stages):
        if stage_index > 0:
            split_df = _with_contributions(split_df, stage_index, stage)
        agg_exprs = {
            name: measure.fold(_contribution_column(stage_index, name)).over(
                window_spec
            )
            for name, measure in stage.items()
        }
        split_df = split_df.withColumns(agg_exprs)
    return split_df


def _contribution_column(stage_index: int, name: str) -> str:
    """Return the name of the column holding a row's contribution to a measure in the given stage."""
    return f"_share_{stage_index}_{name}"


def _with_contributions(
    df: DataFrame, stage_index: int, stage: M.Measures
) -> DataFrame:
    """Add a stage's contribution columns to the input rows. Seed and carried state rows keep their existing values."""
    contributions = {
        _contribution_column(stage_index, name): measure.value
        for name, measure in stage.items()
    }
    for col_name in contributions.keys() & df.columns:
        contributions[col_name] = F.when(
            F.col(_OWN), contributions[col_name]
        ).otherwise(F.col(col_name))
    return df.withColumns(contributions)


def _running_window_spec(
    partition_by: Sequence[str], order_by: Sequence[str], exclusive: bool
) -> WindowSpec:
    window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window_spec.rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow
    )
