"""Per-user state, updated after each cart event. Events with a null ``user_id`` form a single group."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.custom.keyed import (
    AssociativeReduce,
    SplittableProcessor,
    running_max_by,
)
from eventweir.functions import measures as M
from eventweir.functions.events import is_event_type
from eventweir.functions.time import HOUR, micros
from eventweir.operators.triggers import batch_number
from eventweir.schemas import CART_ADD
from eventweir.sinks.tables import KeyedTable
from eventweir.streaming.custom import stream_keyed
from eventweir.streaming.run import Run, reading_once, resumable
from eventweir.streaming.running import (
    RunningCategoryCounts,
    RunningTotals,
    RollingSums,
)
from eventweir.streaming.state import ExpiryPolicy

USER_KEY = ["user_id"]


@resumable
def user_running_count(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit the user's running event count after each cart event."""
    events = run.stream(data_dir, "cart_events").select("seq", "user_id")
    return run.append_each(
        events, "counts", RunningTotals(run, USER_KEY, ["seq"], {"events": M.count()})
    )


@resumable
def user_running_type_counts(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit the user's running counts per event type after each cart event, formatted as ``TYPE=N, TYPE=N``."""
    events = run.stream(data_dir, "cart_events").select("seq", "user_id", "event_type")
    type_counter = RunningCategoryCounts(run, USER_KEY, ["seq"], "event_type")
    counts_expr = "array_join(transform(tally, entry -> concat(entry.category, '=', entry.occurrences)), ', ') AS counts"
    return run.append_each(
        events,
        "counts",
        lambda *args: type_counter(*args).selectExpr("seq", "user_id", counts_expr),
    )


@resumable
def user_event_history(
    spark: SparkSession, data_dir: str, run: Run | None = None, *, page_size: int = 100
) -> DataFrame:
    """Maintain each user's full cart event history as ``seq`` values in arrival order.

    Histories are paginated, so row size stays bounded and a batch updates only a user's last pages.
    """
    assign_ordinals = RunningTotals(run, USER_KEY, ["seq"], {"ordinal": M.count()})
    measures = {
        "seqs": M.Measure(
            F.array("seq"),
            lambda partials: F.sort_array(F.flatten(F.collect_list(partials))),
        )
    }
    pages = KeyedTable.folding(run.table("pages"), [*USER_KEY, "page"], measures)

    @reading_once
    def upsert_pages(batch: DataFrame, batch_id: int) -> None:
        page = batch_number(F.col("ordinal"), page_size).alias("page")
        pages.merge(
            assign_ordinals(batch, batch_id).select(
                *USER_KEY, page, *M.input_exprs(measures)
            ),
            batch_id,
        )

    run.each_batch(
        run.stream(data_dir, "cart_events").select("seq", "user_id"), upsert_pages
    )
    history_expr = "array_join(CAST(seqs AS array<string>), ',') AS history"
    return pages.read().selectExpr(
        "user_id", "page", "size(seqs) AS entries", history_expr
    )


class ExpiringHistory(SplittableProcessor):
    """Per-key list state with a TTL on each entry, cleared after it is emitted with more than ``limit`` entries.

    Input rows have ``seq``, ``user_id`` and ``at_us``, a timestamp in microseconds.
    """

    state_schema = "seqs array<bigint>, times array<bigint>"
    output_schema = "seq bigint, user_id string, entries int, history string"

    def __init__(self, limit: int, time_to_live: timedelta):
        self._limit = limit
        self._ttl_us = micros(time_to_live)

    def step(self, key, state, row, emit):
        seqs, _ = entries = self._appended(state, row.seq, row.at_us)
        emit((row.seq, row.user_id, len(seqs), ",".join(map(str, seqs))))
        return self._unless_full(entries)

    def summarize(self, key, rows):
        """Summarize a chunk by keeping its first ``limit`` rows and tracking each possible list length over the rest.
        Those first rows evict all older entries, so after them only the list length depends on the prior state.
        """
        head = [(row.seq, row.at_us) for row in islice(rows, self._limit)]
        tail, final_lengths = deque(head, maxlen=self._limit), range(len(head) + 1)
        exceeds_limit = False
        for row in rows:
            exceeds_limit = True
            while tail and tail[0][1] <= row.at_us - self._ttl_us:
                tail.popleft()
            final_lengths = [
                (min(length, len(tail)) + 1) % (self._limit + 1)
                for length in final_lengths
            ]
            tail.append((row.seq, row.at_us))
        return head, list(tail), final_lengths if exceeds_limit else None

    def advance(self, key, state, summary):
        head, tail, final_lengths = summary
        for seq, at_us in head:
            state = self._unless_full(self._appended(state, seq, at_us))
        if final_lengths is None:
            return state
        length = final_lengths[len(state[0]) if state else 0]
        return tuple(map(list, zip(*tail[-length:]))) if length else None

    def _appended(self, state, seq: int, at_us: int) -> tuple[list[int], list[int]]:
        seqs, times = state or ([], [])
        num_expired = 0
        while num_expired < len(times) and times[num_expired] <= at_us - self._ttl_us:
            num_expired += 1
        return [*seqs[num_expired:], seq], [*times[num_expired:], at_us]

    def _unless_full(self, entries):
        return None if len(entries[0]) > self._limit else entries


@resumable
def user_history_clear_and_expire(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    limit: int = 10,
    time_to_live: timedelta = HOUR,
) -> DataFrame:
    """Emit the user's recent history after each cart event, clearing it once it exceeds ``limit`` entries.

    Entries expire ``time_to_live`` after arrival, and state is evicted for users who are idle that long.
    """
    events = run.stream(data_dir, "cart_events").selectExpr(
        "seq", "user_id", "unix_micros(ingest_ts) AS at_us"
    )
    last_expiry = F.timestamp_micros(F.array_max("state.times") + micros(time_to_live))
    expiry = ExpiryPolicy(
        clock=F.timestamp_micros("at_us"), deadline=last_expiry, period=time_to_live
    )
    return stream_keyed(
        events,
        run,
        USER_KEY,
        ["at_us", "seq"],
        ExpiringHistory(limit, time_to_live),
        expiry=expiry,
    )


@resumable
def user_last_hour_activity(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    time_to_live: timedelta = HOUR,
) -> DataFrame:
    """For each cart event, emit rolling sums of the user's events that arrived less than ``time_to_live`` before it."""
    events = run.stream(data_dir, "cart_events").select(
        "seq", "user_id", "quantity", "ingest_ts"
    )
    sums = {"entries": F.lit(1), "units": F.coalesce("quantity", F.lit(0))}
    activity = run.append_each(
        events,
        "activity",
        RollingSums(run, USER_KEY, "ingest_ts", "seq", time_to_live, sums),
    )
    return activity.selectExpr(
        "seq", "user_id", "entries", "oldest AS oldest_seq", "units"
    )


def larger_addition(earlier: tuple, later: tuple) -> tuple:
    """Return the record with the greater quantity, or the earlier one on a tie."""
    return later if later.quantity > earlier.quantity else earlier


@resumable
def user_largest_add_so_far(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    combiner: Callable[[tuple, tuple], tuple] | None = None,
) -> DataFrame:
    """After each cart add, emit the user's largest add so far, or the one selected by a custom ``combiner``.

    A ``combiner``, such as ``larger_addition``, takes two records and must be associative. Without one, processing
    stays in the JVM.
    """
    adds = (
        run.stream(data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .dropna(subset="quantity")
    )
    adds = adds.select("seq", "user_id", "sku", "quantity")
    running_max = running_max_by(
        [F.col("quantity"), F.bitwise_not("seq")], adds.columns
    )
    processor = AssociativeReduce(combiner, adds.schema) if combiner else running_max
    return stream_keyed(adds, run, USER_KEY, ["seq"], processor).selectExpr(
        "row.seq",
        "row.user_id",
        "result.seq AS best_seq",
        "result.sku AS best_sku",
        "result.quantity AS best_quantity",
    )
