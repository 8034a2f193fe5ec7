"""User-defined stateful processing of each key's rows in sort order.

Spark sorts the rows, spilling to disk if needed, and the processor receives them one at a time, so no key has to
fit in memory. If a processor can summarize a range of rows, its hot keys are split across tasks. A
``ColumnProcessor`` also supports hot-key splitting and runs entirely in the JVM.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from eventweir.custom.records import Schema, as_struct, map_tuples, make_record_factory
from eventweir.functions import measures as M
from eventweir.operators.running import with_running_aggregates
from eventweir.plans.pieces import (
    SPLIT_COLUMN,
    TASK_COLUMN,
    HotKeySplits,
    plan_hot_key_splits,
)

Emit = Callable[[tuple], None]
State = tuple | None


@dataclass(frozen=True)
class ColumnProcessor:
    """A processor defined by column expressions, whose state consists of measures over a key's preceding rows.

    Each of the ``stages`` adds one column per measure: its value before the current row, null for a key's first row.
    Later stages may reference columns from earlier ones. ``output`` builds the result once all stages are applied.
    """

    stages: Sequence[M.Measures]
    output: Callable[[DataFrame], DataFrame]

    @property
    def measures(self) -> M.Measures:
        return {
            name: measure for stage in self.stages for name, measure in stage.items()
        }

    def with_state(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        carried: DataFrame | None = None,
    ) -> DataFrame:
        """Add the columns of all stages, using the keys and measures in ``carried`` as the initial state."""
        splits = plan_hot_key_splits(df, keys, order_cols) if keys else None
        return with_running_aggregates(
            df,
            keys,
            order_cols,
            self.stages,
            carried=carried,
            exclusive=True,
            pieces=splits,
        )


class KeyedProcessor(ABC):
    """A processor with per-key state. Keys, rows, states and outputs are tuples; rows have named fields.

    State fields are scalars, or arrays or maps of scalars. A ``None`` state is not stored.
    Outputs are converted in batches, so emit a copy of any object that is mutated later.
    """

    state_schema: Schema
    output_schema: Schema

    @abstractmethod
    def step(self, key: tuple, state: State, row: tuple, emit: Emit) -> State:
        """Process one row, ``emit`` zero or more outputs and return the new state. The initial state is ``None``."""

    def setup(self) -> None:
        """Acquire resources. Each task calls this once on its own copy of the processor, before processing rows."""

    def teardown(self) -> None:
        """Release the resources acquired in ``setup``. Called at the end of each task, even on failure."""


class SplittableProcessor(KeyedProcessor):
    """A processor that can compute the state transition for a range of rows without knowing the initial state."""

    @abstractmethod
    def summarize(self, key: tuple, rows: Iterator[tuple]) -> Any:
        """Summarize the state transition of one or more rows for ``advance``, as a small value of built-in types."""

    @abstractmethod
    def advance(self, key: tuple, state: State, summary: Any) -> State:
        """Apply ``summary`` to ``state``, returning the same state as calling ``step`` on each summarized row."""


class KeyedCoProcessor(KeyedProcessor):
    """A processor with one handler per input feed of ``connect``. Both handlers share the same state."""

    @abstractmethod
    def on_first(self, key: tuple, state: State, row: tuple, emit: Emit) -> State:
        """Process a row from the first feed. See ``step``."""

    @abstractmethod
    def on_second(self, key: tuple, state: State, row: tuple, emit: Emit) -> State:
        """Process a row from the second feed. See ``step``."""

    def step(self, key: tuple, state: State, row: tuple, emit: Emit) -> State:
        return (self.on_second if row.feed_no else self.on_first)(key, state, row, emit)


class RollingReduce(KeyedProcessor):
    """Reduces each key's rows with ``combine(accumulator, row)``, which returns a row with the same schema.

    Emits two structs per input row: the ``row`` itself and the running ``result``.
    """

    def __init__(self, combine: Callable[[tuple, tuple], tuple], row_schema: Schema):
        self._combine = combine
        self.state_schema = as_struct(row_schema)
        self.output_schema = (
            StructType().add("row", self.state_schema).add("result", self.state_schema)
        )
        self._record = make_record_factory(self.state_schema.names)

    def step(self, key, state, row, emit):
        result = self._fold(state, row)
        emit((row, result))
        return result

    def _fold(self, accumulator: State, row: tuple) -> tuple:
        return (
            row
            if accumulator is None
            else self._record(self._combine(accumulator, row))
        )


class AssociativeReduce(RollingReduce, SplittableProcessor):
    """A rolling reduce with an associative combine function, which allows hot keys to be split."""

    def summarize(self, key, rows):
        return tuple(reduce(self._fold, rows))

    def advance(self, key, state, summary):
        return self._fold(state, self._record(summary))


def running_max_by(
    order_exprs: Sequence[Column], columns: Sequence[str]
) -> ColumnProcessor:
    """Build a JVM-side rolling reduce keeping the maximum row by ``order_exprs``. Output matches ``RollingReduce``."""
    row = F.struct(*columns).alias("row")
    candidate = F.struct(
        *(expr.alias(f"merit_{index}") for index, expr in enumerate(order_exprs)), row
    )
    result = F.greatest("_best", candidate)["row"].alias("result")
    return ColumnProcessor(
        [{"_best": M.maximum(candidate)}], lambda df: df.select(row, result)
    )


def connect(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Union two feeds of any schema, tagging rows with ``feed_no`` (0 or 1), which can also serve as a tiebreaker."""
    return first_df.withColumn("feed_no", F.lit(0)).unionByName(
        second_df.withColumn("feed_no", F.lit(1)), allowMissingColumns=True
    )


def process_keyed(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    processor: KeyedProcessor | ColumnProcessor,
) -> DataFrame:
    """Run ``processor`` on a table and return its output. ``order_cols`` must be non-null integers or timestamps."""
    if isinstance(processor, ColumnProcessor):
        return processor.output(processor.with_state(df, keys, order_cols))
    return outputs_of(scan_keyed(df, keys, order_cols, processor))


def scan_keyed(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    processor: KeyedProcessor,
    *,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Run ``processor``, resuming from the per-key ``state`` in ``carried``.

    Unpack the result with ``outputs_of`` and ``extract_states``.
    """
    initial_states_df = (
        None
        if carried is None
        else carried.select(*keys, F.lit(0).alias(SPLIT_COLUMN), "state")
    )
    splits = (
        plan_hot_key_splits(df, keys, order_cols)
        if isinstance(processor, SplittableProcessor)
        else HotKeySplits(keys)
    )
    assigned_df = splits.assign(df)
    if splits.cuts:
        is_split = splits.is_split()
        summaries_df = _summarize_splits(
            assigned_df.filter(is_split), splits, order_cols, processor
        )
        split_states_df = _compute_initial_states(
            summaries_df,
            None if initial_states_df is None else initial_states_df.filter(is_split),
            keys,
            processor,
        )
        initial_states_df = (
            split_states_df
            if initial_states_df is None
            else split_states_df.unionByName(initial_states_df.filter(~is_split))
        )
    return _process_splits(
        assigned_df, initial_states_df, splits, order_cols, processor
    )


def outputs_of(scanned: DataFrame) -> DataFrame:
    """Extract the emitted rows from a ``scan_keyed`` result."""
    return scanned.filter("output IS NOT NULL").select("output.*")


def extract_states(scanned: DataFrame) -> DataFrame:
    """Return each split's keys, ``SPLIT_COLUMN`` and ending ``state``. A key's last split holds its final state."""
    return scanned.filter("ending IS NOT NULL").select("ending.*")


def _summarize_splits(
    assigned_df: DataFrame,
    splits: HotKeySplits,
    order_cols: Sequence[str],
    processor: SplittableProcessor,
) -> DataFrame:
    """Return the keys, ``SPLIT_COLUMN`` and pickled ``summary`` for each split."""
    columns = [name for name in assigned_df.columns if name != SPLIT_COLUMN]
    get_split_key = _make_split_key_getter(columns, splits.keys)

    def summarize_partition(tuples):
        make_record = make_record_factory(columns)
        for split_key, split_rows in groupby(tuples, get_split_key):
            yield *split_key, pickle.dumps(
                processor.summarize(
                    split_key[:-1], (make_record(row[:-1]) for row in split_rows)
                )
            )

    sorted_df = _partition_and_sort_splits(
        assigned_df.select(*columns, SPLIT_COLUMN), splits, order_cols
    )
    return _map_with_processor(
        processor,
        sorted_df,
        summarize_partition,
        _build_split_key_schema(assigned_df, splits.keys).add("summary", "binary"),
    )


def _compute_initial_states(
    summaries_df: DataFrame,
    prior_states_df: DataFrame | None,
    keys: Sequence[str],
    processor: SplittableProcessor,
) -> DataFrame:
    """Return each split's keys, ``SPLIT_COLUMN`` and initial ``state``, using a per-key prefix scan of summaries."""
    state_schema = as_struct(processor.state_schema)
    state_fields = state_schema.names
    num_keys = len(keys)

    def scan_summaries(tuples):
        make_state = make_record_factory(state_fields)
        for key, group_rows in groupby(tuples, itemgetter(slice(num_keys))):
            state = None
            for *_, split_id, summary, seed in group_rows:
                if summary is None:
                    state = make_state(seed[0].values())
                else:
                    yield *key, split_id, (
                        None if state is None else deepcopy(tuple(state))
                    )
                    state = processor.advance(key, state, pickle.loads(summary))

    partitioned_df = _union_initial_states(
        summaries_df, prior_states_df, state_schema
    ).repartition(*(keys or [1]))
    sorted_df = partitioned_df.sortWithinPartitions(
        *keys, SPLIT_COLUMN, F.isnotnull("summary")
    )
    return _map_with_processor(
        processor,
        sorted_df,
        scan_summaries,
        _build_split_key_schema(summaries_df, keys).add("state", state_schema),
    )


def _process_splits(
    assigned_df: DataFrame,
    initial_states_df: DataFrame | None,
    splits: HotKeySplits,
    order_cols: Sequence[str],
    processor: KeyedProcessor,
) -> DataFrame:
    """Process each split, returning one row per emitted ``output`` struct and one ``ending`` struct row per split."""
    columns = [name for name in assigned_df.columns if name != SPLIT_COLUMN]
    get_split_key = _make_split_key_getter(columns, splits.keys)
    state_schema = as_struct(processor.state_schema)
    state_fields = state_schema.names

    def process_partition(tuples):
        make_record = make_record_factory(columns)
        make_state = make_record_factory(state_fields)
        output_buffer = []
        for split_key, split_rows in groupby(tuples, get_split_key):
            key, state = split_key[:-1], None
            for row in split_rows:
                if seed := row[-1]:
                    state = make_state(seed[0].values())
                    continue
                state = processor.step(
                    key, state, make_record(row[:-2]), output_buffer.append
                )
                for output in output_buffer:
                    yield output, None
                output_buffer.clear()
            yield None, (*split_key, state)

    # Initial-state rows have null ordering columns, so they sort before the data rows.
    sorted_df = _partition_and_sort_splits(
        _union_initial_states(
            assigned_df.select(*columns, SPLIT_COLUMN), initial_states_df, state_schema
        ),
        splits,
        order_cols,
    )
    ending_schema = _build_split_key_schema(assigned_df, splits.keys).add(
        "state", state_schema
    )
    schema = (
        StructType()
        .add("output", as_struct(processor.output_schema))
        .add("ending", ending_schema)
    )
    return _map_with_processor(processor, sorted_df, process_partition, schema)


def _map_with_processor(
    processor: KeyedProcessor, df: DataFrame, transform: Callable, schema: StructType
) -> DataFrame:
    def run_task(tuples):
        processor.setup()
        try:
            yield from transform(tuples)
        finally:
            processor.teardown()

    return map_tuples(df, run_task, schema)


def _union_initial_states(
    df: DataFrame, initial_states_df: DataFrame | None, state_schema: StructType
) -> DataFrame:
    """Append one row per non-null initial state, held in a trailing ``_seed`` array that is empty for other rows.

    An array is used because a mostly null struct is slow to transfer to Python when the state contains arrays.
    """
    df = df.withColumn("_seed", F.array().cast(ArrayType(state_schema)))
    if initial_states_df is None:
        return df
    seed_df = (
        initial_states_df.dropna(subset="state")
        .withColumn("_seed", F.array("state"))
        .drop("state")
    )
    return df.unionByName(seed_df, allowMissingColumns=True)


def _partition_and_sort_splits(
    df: DataFrame, splits: HotKeySplits, order_cols: Sequence[str]
) -> DataFrame:
    partitioned_df = (
        splits.spread(df).drop(TASK_COLUMN)
        if splits.cuts
        else df.repartition(*splits.keys, SPLIT_COLUMN)
    )
    return partitioned_df.sortWithinPartitions(*splits.keys, SPLIT_COLUMN, *order_cols)


def _make_split_key_getter(
    columns: Sequence[str], keys: Sequence[str]
) -> Callable[[tuple], tuple]:
    """Return a function that extracts ``(*keys, split_id)`` from a ``(*columns, split_id)`` tuple."""
    if not keys:
        return itemgetter(slice(len(columns), len(columns) + 1))
    return itemgetter(*(columns.index(key) for key in keys), len(columns))


def _build_split_key_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([df.schema[name] for name in (*keys, SPLIT_COLUMN)])
