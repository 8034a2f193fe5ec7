"""Tests for sources and sinks. All broker addresses, credentials and malformed payloads are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.fs
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from eventweir import cli, folders
from eventweir.custom.rows import flat_map_rows
from eventweir.jobs.game import ingest
from eventweir.jobs.messaging import lines, topics
from eventweir.jobs.messaging.landing import quarantined
from eventweir.jobs.messaging.payloads import decode_people, encode_people
from eventweir.jobs.numbers import arithmetic
from eventweir.jobs.shop.feeds import cart_feed_union, cart_multi_outputs
from eventweir.jobs.shop.traffic import cart_count_trigger
from eventweir.schemas import CART_ADD, GAME_FINISHED, PLAYER_REGISTERED
from eventweir.sinks.custom import make_sink_writer
from eventweir.sinks.fanout import console_sink
from eventweir.sinks.text import LineFileSink
from eventweir.sources import synthetic
from eventweir.sources.segment_log import SegmentLog, append_segments
from eventweir.sources.sharded_log import LogReader, ShardedLog, OffsetRange
from eventweir.sources.tables import read_table
from eventweir.sources.text import read_lines
from eventweir.sources.topics import Topic, from_kafka_records
from tests.feeds import (
    START,
    at,
    cart,
    delete_last_commit,
    sort_nulls_first,
    collect_sorted_rows,
)


@pytest.fixture
def external_writes(monkeypatch) -> list[tuple]:
    """Capture the rows and options of Kafka and Cassandra writes, since neither service is available in tests."""
    writes, original_save = [], DataFrameWriter.save

    def mock_save(writer, *args, format=None, **options):
        if format in ("kafka", "org.apache.spark.sql.cassandra"):
            writes.append((collect_sorted_rows(writer._df), options))
        else:
            original_save(writer, *args, format=format, **options)

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return writes


def message(offset: int, payload: bytes | None, topic: str = "people") -> dict:
    return {
        "topic": topic,
        "partition_id": 0,
        "log_offset": offset,
        "payload": payload,
        "ingest_ts": at(offset),
    }


def log_lines(*texts: str) -> list[dict]:
    return [
        {"file_name": "node.log", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


class CountingLog(ShardedLog):
    """In-memory log with two shards of offsets that tracks its open readers."""

    schema = "shard string, offset bigint"

    def __init__(self):
        self.open_readers = []

    def stretches(self):
        return [
            OffsetRange("a", 5, 9),
            OffsetRange("a", 20, 22),
            OffsetRange("b", 0, 1),
        ]

    def open(self, offset_range):
        self.open_readers.append(offset_range)
        return offset_range

    def read(self, handle, offset_range):
        return (
            (offset_range.shard, offset)
            for offset in range(offset_range.first, offset_range.last + 1)
        )

    def close(self, handle):
        self.open_readers.remove(handle)


class FlakySink(LineFileSink):
    """Sink that fails partway through each task's first attempt."""

    def write(self, row):
        super().write(row)
        if row[0] == "second" and TaskContext.get().attemptNumber() == 0:
            raise OSError("connection lost")


class CommitFailingSink(LineFileSink):
    def commit(self, commit_message):
        raise OSError("crashed before publishing")


def test_log_reader_reads_between_start_and_end_offsets():
    log = CountingLog()
    reader = LogReader(log, readers=2)
    assert reader.latestOffset() == {"a": 22, "b": 1}
    partitions = reader.partitions({"a": 7}, {"a": 20, "b": 1})
    assert len(partitions) == 2
    records = sorted(row for partition in partitions for row in reader.read(partition))
    assert records == [("a", 8), ("a", 9), ("a", 20), ("b", 0), ("b", 1)]
    assert not log.open_readers


def test_cancelled_reader_is_closed():
    log = CountingLog()
    reader = LogReader(log, readers=1)
    rows = reader.read(*reader.partitions({}, reader.latestOffset()))
    next(rows)
    assert log.open_readers
    rows.close()
    assert not log.open_readers


def test_segment_log_is_ingested_exactly_once_across_restarts(
    spark, odd_tables, run, tmp_path
):
    messages_df = read_table(spark, odd_tables, "topic_messages").drop("ingest_ts")
    log_dir = str(tmp_path / "log")
    for num_readers, predicate in (
        (1, "log_offset < 8589934620"),
        (4, "log_offset >= 8589934620"),
    ):
        append_segments(messages_df.filter(predicate), log_dir)
        delete_last_commit(run.checkpoint)
        summary_df = topics.segment_log_ingest(spark, log_dir, run, readers=num_readers)
    distinct_rows = collect_sorted_rows(messages_df.distinct())
    assert (
        collect_sorted_rows(spark.read.parquet(f"{run.output}/messages"))
        == distinct_rows
    )
    shard_counts = Counter(row[:2] for row in distinct_rows)
    expected = sort_nulls_first(
        (*shard, count) for shard, count in shard_counts.items()
    )
    assert (
        collect_sorted_rows(summary_df, "topic", "partition_id", "messages") == expected
    )


def test_segment_log_opens_only_listings_after_start_offset(spark, tmp_path):
    messages_df = spark.range(6).selectExpr(
        "'t' topic", "0L partition_id", "id log_offset", "X'00' payload"
    )
    append_segments(messages_df.filter("log_offset < 3"), str(tmp_path))
    (consumed_listing,) = (tmp_path / "listings").iterdir()
    for file in consumed_listing.glob("*.parquet"):
        # Deliberately corrupt this listing so that opening it would fail.
        file.write_bytes(b"unreadable")
    for predicate in ("log_offset >= 3", "log_offset > 9"):
        append_segments(messages_df.filter(predicate), str(tmp_path))
    reader = LogReader(SegmentLog(str(tmp_path)), readers=1)
    assert reader.latestOffset() == {'["t", 0]': 5}
    (partition,) = reader.partitions({'["t", 0]': 2}, reader.latestOffset())
    assert [
        offset
        for batch in reader.read(partition)
        for offset in batch["log_offset"].to_pylist()
    ] == [3, 4, 5]


def test_text_files_are_read_once_and_split_on_any_line_ending(spark, run, tmp_path):
    input_dir = tmp_path / "text"
    input_dir.mkdir()
    for name, content in (
        ("first", b'a\r\n\n "b" \ra\n'),
        ("second", "a\nZoë".encode()),
    ):
        (input_dir / name).write_bytes(content)
        counts_df = lines.text_folder_ingest(spark, str(input_dir), run)
    assert collect_sorted_rows(counts_df) == [
        ("", 1),
        (' "b" ', 1),
        ("Zoë", 1),
        ("a", 3),
    ]


def test_task_retry_does_not_duplicate_lines(spark, inbox, run, tmp_path):
    inbox.deliver("server_log_lines", log_lines("\ufefffirst", "second", "third"))
    stream_df = run.stream(inbox.path, "server_log_lines").select("line_text")
    output_dir = tmp_path / "lines"
    run.each_batch(
        stream_df, make_sink_writer(FlakySink(str(output_dir)), run.state("receipts"))
    )
    assert collect_sorted_rows(read_lines(spark, str(output_dir))) == [
        ("second",),
        ("third",),
        ("\ufefffirst",),
    ]
    assert not list((output_dir / "_pending").iterdir())


def test_pending_commits_are_recovered_after_crash(spark, inbox, run, tmp_path):
    inbox.deliver("server_log_lines", log_lines("only"))
    stream_df = run.stream(inbox.path, "server_log_lines").select("line_text")
    output_dir = str(tmp_path / "lines")
    with pytest.raises(StreamingQueryException, match="crashed before publishing"):
        run.each_batch(
            stream_df,
            make_sink_writer(CommitFailingSink(output_dir), run.state("receipts")),
        )
    assert read_lines(spark, output_dir).count() == 0
    run.each_batch(
        stream_df, make_sink_writer(LineFileSink(output_dir), run.state("receipts"))
    )
    assert collect_sorted_rows(read_lines(spark, output_dir)) == [("only",)]


def test_feed_union_rejects_mismatched_file_schemas(spark, inbox, run):
    inbox.deliver("cart_events", [cart()])
    feed_dir = Path(inbox.path, "cart_file_events.parquet")
    feed_dir.mkdir()
    assert cart_feed_union(spark, inbox.path, run).count() == 1
    read_table(spark, inbox.path, "cart_events").drop("quantity").write.parquet(
        str(feed_dir), mode="append"
    )
    with pytest.raises(ValueError, match="different schemas"):
        cart_feed_union(spark, inbox.path, run)


def test_each_writer_creates_one_text_file(spark, inbox, run):
    inbox.deliver("number_feed", [{"n": 2**31 - 1}] * 10)
    counts_df = arithmetic.numbers_expand_to_text(spark, inbox.path, run, writers=4)
    assert collect_sorted_rows(counts_df) == [(2**31 - 1, 10), (2**31, 10)]
    assert len(list(Path(run.output).rglob("part-*.txt"))) == 4


def test_people_encoding_round_trips(spark):
    people_df = spark.createDataFrame(
        [("", -(2**31)), (' "Zoë" \n', 0), ("Mary Jane", 43)], "name string, age int"
    )
    assert collect_sorted_rows(
        decode_people(encode_people(people_df).select("payload")), "name", "age"
    ) == collect_sorted_rows(people_df)


def test_malformed_messages_are_quarantined_with_payload(spark, inbox, run):
    inbox.deliver(
        "topic_messages",
        [message(0, b"Bob,11,x"), message(1, b"\xffBob"), message(2, b"Bob, 11")],
    )
    topics.topic_people_decode(spark, inbox.path, run)
    assert collect_sorted_rows(run.table("people").read(), "name", "age") == [
        ("Bob", 11)
    ]
    quarantined_rows = collect_sorted_rows(run.table("quarantine").read())
    assert quarantined_rows == [
        (0, 1, b"\xffBob", "missing_field"),
        (0, 2, b"Bob, 11", "bad_age"),
    ]


def test_strict_decoding_fails_on_malformed_message(spark, inbox, run):
    inbox.deliver(
        "topic_messages",
        [message(0, b"Bob,11"), message(1, b"not a person", topic="other")],
    )
    assert topics.topic_people_decode(spark, inbox.path, run, strict=True).count() == 1
    inbox.deliver("topic_messages", [message(2, b"Al,1"), message(3, b"Bob,x")])
    with pytest.raises(StreamingQueryException, match="bad_age at offset 3"):
        topics.topic_people_decode(spark, inbox.path, run, strict=True)
    assert run.table("people").read().count() == 1


@pytest.mark.parametrize(
    ("job", "feed", "condition", "key"),
    [
        (ingest.server_variant_tables, "server_events", "true", ["seq"]),
        (
            ingest.server_log_ingest,
            "server_log_lines",
            "true",
            ["file_name", "line_no"],
        ),
        (
            topics.topic_cart_ingest,
            "topic_messages",
            "topic = 'events'",
            topics.POSITION_COLUMNS,
        ),
    ],
)
def test_stored_and_quarantined_rows_reconcile_with_input(
    spark, odd_tables, run, job, feed, condition, key
):
    stored_keys = collect_sorted_rows(job(spark, odd_tables, run), *key)
    quarantined_keys = collect_sorted_rows(run.table("quarantine").read(), *key)
    input_df = read_table(spark, odd_tables, feed).filter(condition).distinct()
    assert sort_nulls_first(stored_keys + quarantined_keys) == collect_sorted_rows(
        input_df, *key
    )


def test_variant_table_contains_only_its_own_columns(spark, inbox, run):
    inbox.deliver(
        "server_events",
        [
            {
                "event_type": GAME_FINISHED,
                "ts": at(0),
                "game_id": "g",
                "nickname": "stray",
            }
        ],
    )
    ingest.server_variant_tables(spark, inbox.path, run)
    assert collect_sorted_rows(run.table(GAME_FINISHED).read()) == [
        (1, 0, "game|g", "g")
    ]


def test_kafka_source_starts_at_earliest_offset_and_matches_stored_log_schema(
    spark, empty_tables
):
    assert Topic("events", "broker:9092", "team").consumer_options(
        messages_per_batch=1000
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "kafka.group.id": "team",
        "maxOffsetsPerTrigger": "1000",
        "startingOffsets": "earliest",
    }
    kafka_df = spark.createDataFrame(
        [],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert (
        from_kafka_records(kafka_df).dtypes
        == read_table(spark, empty_tables, "topic_messages").drop("topic").dtypes
    )


def test_synthetic_events_do_not_depend_on_partitioning(spark):
    ids_df = synthetic.generate_sequence(spark, 1, 1000)
    rows = collect_sorted_rows(
        synthetic.cart_events(ids_df, START, removals=True, source="files")
    )
    assert rows == collect_sorted_rows(
        synthetic.cart_events(
            ids_df.repartition(3), START, removals=True, source="files"
        )
    )
    seqs, event_types, user_ids, skus, quantities, event_times, arrival_times = zip(
        *rows
    )
    assert seqs == event_times == arrival_times == tuple(range(1, 1001))
    assert all(400 < count < 600 for count in Counter(event_types).values())
    assert set(user_ids) == set(synthetic.SHOPPERS) and set(quantities) == set(
        range(10)
    )
    assert len(set(skus)) == 1000 and all(
        sku.startswith("files_") and len(sku) == 42 for sku in skus
    )


def test_synthetic_bursts_views_and_numbers(spark):
    ids_df = synthetic.generate_sequence(spark, 1, 7)
    assert [
        second
        for (second,) in collect_sorted_rows(
            synthetic.generate_cart_bursts(ids_df, START, 3), "ts"
        )
    ] == [0, 0, 0, 3, 3, 3, 6]
    assert (
        len(
            set(
                collect_sorted_rows(
                    synthetic.catalog_events(ids_df, START), "product_id"
                )
            )
        )
        == 7
    )
    assert collect_sorted_rows(
        synthetic.generate_random_numbers(ids_df, seed=1)
    ) != collect_sorted_rows(synthetic.generate_random_numbers(ids_df, seed=2))


def test_jobs_run_on_synthetic_feed(spark, tmp_path):
    bursts_df = synthetic.generate_cart_bursts(
        synthetic.generate_sequence(spark, 1, 20), START, 10
    )
    bursts_df.write.parquet(str(tmp_path / "cart_events.parquet"))
    assert collect_sorted_rows(
        cart_count_trigger(spark, str(tmp_path)), "seq", "events"
    ) == [(5, 5), (10, 10), (15, 5), (20, 10)]


def test_synthetic_stream_initial_rows_match_batch(spark, run):
    streamed_rows = collect_sorted_rows(
        run.to_files(
            synthetic.cart_events(synthetic.stream_sequence(spark, 5), START), "events"
        )
    )
    assert streamed_rows == collect_sorted_rows(
        synthetic.cart_events(synthetic.generate_sequence(spark, 1, 5), START)
    )


def test_console_sink_writes_every_row_from_executors(spark, tmp_path):
    def write_partition_output(text):
        (tmp_path / str(TaskContext.get().partitionId())).write_text(text)

    console_sink(write=write_partition_output)(spark.range(500, numPartitions=2), 0)
    printed_ids = [
        json.loads(line)["id"]
        for file in tmp_path.iterdir()
        for line in file.read_text().splitlines()
    ]
    assert sorted(printed_ids) == list(range(500))


def test_each_named_output_contains_only_its_own_columns(spark, inbox, run):
    def build_outputs(events_df):
        units_df = flat_map_rows(
            events_df, lambda row: [(row.sku,)] * row.quantity, "product string"
        )
        return {"units": units_df, "shoppers": events_df.select("user_id")}

    inbox.deliver("cart_events", [cart(quantity=2)])
    cart_multi_outputs(spark, inbox.path, run, build_outputs)
    assert collect_sorted_rows(run.table("units").read()) == [("boots",)] * 2
    assert collect_sorted_rows(run.table("shoppers").read()) == [("ann",)]


def test_streaming_job_consumes_topic_in_bounded_micro_batches(spark, inbox, run):
    payloads = [
        json.dumps({"event_type": PLAYER_REGISTERED, "ts": str(at(second))}).encode()
        for second in range(5)
    ]
    messages = [
        message(offset, payload, "game")
        for offset, payload in enumerate([*payloads, b"{", b"{}", None])
    ]
    inbox.deliver("topic_messages", messages * 2)
    base_args = [
        "--input",
        inbox.path,
        "--output",
        run.output,
        "--checkpoint",
        run.checkpoint,
        "--parallelism",
        "1",
    ]
    cli.launch(
        spark,
        [
            "registrations_tumbling",
            *base_args,
            "--topic=server_events=game",
            "--messages-per-batch=3",
        ],
    )
    assert collect_sorted_rows(cli.read_result(spark, run.output)) == [
        (0, 3, 3),
        (3, 6, 2),
    ]
    assert run.table("windows").last_batch == 2
    expected = [
        (0, 5, b"{", "bad_json"),
        (0, 6, b"{}", "no_type"),
        (0, 7, None, "bad_json"),
    ]
    assert collect_sorted_rows(quarantined(run, "server_events")) == expected


def test_relay_returns_latest_published_total_per_window(spark, inbox, run):
    for offset in range(2):
        payload = f"{CART_ADD},ann,boots,2,{int(at(3599).timestamp()) * 1000}".encode()
        inbox.deliver(
            "topic_messages",
            [message(0, payload, "events"), message(offset, payload, "events")],
        )
        totals_df = topics.topic_cart_totals_relay(spark, inbox.path, run)
    assert collect_sorted_rows(totals_df) == [(0, CART_ADD, 2, 4)]
    assert (
        collect_sorted_rows(run.table("published").read(), "topic")
        == [("cart-totals",)] * 2
    )


def test_arrow_path_resolution_matches_spark(spark, monkeypatch):
    monkeypatch.setattr(pyarrow.fs, "FileSystem", SimpleNamespace(from_uri=str))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.defaultFS", "hdfs://localhost:8020")
    try:
        assert (
            folders.resolve_arrow_filesystem("/data/out")
            == "hdfs://localhost:8020/data/out"
        )
        assert folders.resolve_arrow_filesystem("file:/data/a b")[1] == "/data/a b"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")
