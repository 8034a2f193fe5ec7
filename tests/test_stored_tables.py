"""Tests for micro-batch table writes and the daily archive."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from eventweir.functions import measures as M
from eventweir.jobs.shop.feeds import cart_daily_archive
from eventweir.jobs.shop.reports import shop_daily_product_report
from eventweir.jobs.shop.users import user_running_count
from eventweir.sinks import tables
from eventweir.sinks.tables import BatchTable, KeyedTable
from eventweir.sources.tables import read_table
from tests.feeds import at, cart, collect_sorted_rows


def ids(spark, *values: int):
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias("id")
    )


def test_append_is_idempotent_on_batch_replay(spark, tmp_path):
    BatchTable(spark, str(tmp_path)).append(ids(spark, 1), 0)
    reopened = BatchTable(spark, str(tmp_path))
    reopened.append(ids(spark, 1), 0)
    reopened.append(ids(spark, 2), 1)
    assert collect_sorted_rows(reopened.read()) == [(1,), (2,)]
    assert collect_sorted_rows(reopened.before(1)) == [(1,)]
    assert reopened.before(0) is None


def test_failed_write_commits_no_rows(spark, tmp_path):
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(IF(id = 3, raise_error('lost'), id)) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        BatchTable(spark, str(tmp_path)).append(failing_df, 0)
    reopened = BatchTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        reopened.read()
    reopened.append(ids(spark, 7), 0)
    assert collect_sorted_rows(reopened.read()) == [(7,)]


def test_rejects_output_from_different_checkpoint(spark, inbox, run, tmp_path):
    inbox.deliver("cart_events", [cart()])
    user_running_count(spark, inbox.path, run)
    with pytest.raises(ValueError, match="not written under the checkpoint"):
        user_running_count(
            spark, inbox.path, replace(run, checkpoint=str(tmp_path / "other"))
        )


def test_replace_deletes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    BatchTable(spark, str(tmp_path)).replace(ids(spark, 0), 0)
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(1, 5):
        table.replace(ids(spark, batch_id), batch_id)
    assert collect_sorted_rows(table.read()) == [(4,)]
    assert collect_sorted_rows(table.before(4)) == [(3,)]
    assert sorted(
        int(part.name.split("_")[2]) for part in tmp_path.glob("batches_*")
    ) == [0, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_replaced_rows_remain_readable_during_grace_period(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), grace_batches=2)
    table.replace(ids(spark, 0), 0)
    snapshot_df = BatchTable(spark, str(tmp_path)).read()
    for batch_id in range(1, 4):
        table.replace(ids(spark, batch_id), batch_id)
    assert collect_sorted_rows(snapshot_df) == [(0,)]
    table.replace(ids(spark, 4), 4)
    assert not list(tmp_path.glob("batches_0_0_*"))


def test_keyed_table_writes_only_changed_rows_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    batch_table = BatchTable(spark, str(tmp_path))
    keyed_table = KeyedTable.folding(batch_table, ["id"], {"n": M.count()})
    part_counts = []
    for batch_id in range(10):
        for _ in range(2):
            keyed_table.merge(
                ids(spark, -1, -1, batch_id).withColumn("n", F.lit(1)), batch_id
            )
        part_counts.append(batch_table.part_count())
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_rows(batch_table.read_batch(9)) == [(-1, 2), (9, 1)]
    reopened = KeyedTable.folding(
        BatchTable(spark, str(tmp_path)), ["id"], {"n": M.count()}
    )
    assert collect_sorted_rows(reopened.read()) == [
        (-1, 20),
        *((key, 1) for key in range(10)),
    ]
    assert collect_sorted_rows(reopened.before(9, keys_of=ids(spark, -1, 9))) == [
        (-1, 18)
    ]


def test_archive_handles_overlapping_loads_and_late_rows(spark, inbox, run, tmp_path):
    day = 86_400
    start_date = date(2022, 2, 2)
    end_date = date(2022, 2, 3)
    inbox.deliver(
        "cart_events",
        [
            cart(0),
            cart(day, ts=at(day - 1)),
            cart(day),
            cart(day, ts=None),
            cart(2 * day),
        ],
    )
    assert collect_sorted_rows(
        cart_daily_archive(spark, inbox.path, run, first=start_date, last=start_date)
    ) == [(start_date, 1, 0, 1, 1)]
    for _ in range(2):
        summary_df = cart_daily_archive(
            spark, inbox.path, run, first=start_date, last=end_date, loads=1
        )
        assert collect_sorted_rows(summary_df) == [
            (None, 1, 0, 4, 4),
            (start_date, 2, 1, 1, 2),
            (end_date, 1, 0, 3, 3),
        ]
    assert (tmp_path / "output" / "archive" / "event_date=2022-02-02").is_dir()


def test_archive_does_not_commit_temporary_files_from_failed_load(spark, inbox, run):
    inbox.deliver("cart_events", [cart()])
    orphaned_task_path = f"{run.output}/archive/_temporary/0/task_202202020000_0001_m_000000/event_date=2022-02-02"
    read_table(spark, inbox.path, "cart_events").write.parquet(orphaned_task_path)
    assert collect_sorted_rows(
        cart_daily_archive(spark, inbox.path, run), "events"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("small_bytes", "part_counts"),
    [(1 << 20, [1, 2, 1, 2, 1, 2]), (0, [1, 2, 3, 4, 5, 6])],
)
def test_compacts_only_small_appends(
    spark, tmp_path, monkeypatch, small_bytes, part_counts
):
    monkeypatch.setattr(tables, "COMPACT_EVERY", 3)
    monkeypatch.setattr(tables, "SMALL_BYTES", small_bytes)
    table = BatchTable(spark, str(tmp_path))
    for batch_id, expected in enumerate(part_counts):
        for _ in range(2):
            table.append(ids(spark, batch_id), batch_id)
        assert table.part_count() == expected
    assert collect_sorted_rows(BatchTable(spark, str(tmp_path)).read()) == list(
        zip(range(6))
    )


def test_daily_report_is_idempotent_and_partitioned_by_date(
    spark, inbox, run, tmp_path
):
    inbox.deliver("cart_events", [cart(), cart(86_400)])
    inbox.deliver("cart_file_events", [cart(sku="files_")])
    inbox.deliver("catalog_events", [])
    for _ in range(2):
        assert shop_daily_product_report(spark, inbox.path, run).count() == 2
    quarantine_df = BatchTable(spark, f"{run.output}/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "feed", "seq", "sku") == [
        ("cart_file_events", 1, "files_")
    ]
    partition_path = next(
        tmp_path.glob("output/report/batches_0_1_*/event_date=2022-02-03")
    )
    assert spark.read.parquet(str(partition_path)).count() == 1
