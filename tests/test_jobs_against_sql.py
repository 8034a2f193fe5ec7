"""Test that each job with a SQL equivalent matches that query's result, regardless of input order or batching."""

from __future__ import annotations

from dataclasses import replace

import pytest

from eventweir.jobs import get_equivalent_sql
from eventweir.jobs.catalog import JOBS, is_resumable
from eventweir.streaming.run import Run
from tests.compare import assert_same_table, run_sql
from tests.feeds import Inbox, delete_last_commit
from tests.odd_feeds import split_into_deliveries, make_edge_case_feeds

SQL_BY_JOB = {
    name: sql
    for name in JOBS
    if (sql := get_equivalent_sql(JOBS[name.removesuffix("_resumed")]))
}
# Spark's watermark drops late rows in ``closed_windows``, so that job is replayed in event-time order instead.
BATCH_INDEPENDENT_JOBS = [
    name for name in SQL_BY_JOB if is_resumable(JOBS[name]) and name != "closed_windows"
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_sample_tables(spark, small_tables, ahead, request, job):
    result = ahead(
        request.node, lambda job_name: JOBS[job_name](spark, small_tables).toArrow()
    )
    assert_same_table(result, run_sql(small_tables, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_unordered_edge_case_rows(
    spark, odd_tables, ahead, request, job
):
    result = ahead(
        request.node, lambda job_name: JOBS[job_name](spark, odd_tables).toArrow()
    )
    assert result.num_rows
    assert_same_table(result, run_sql(odd_tables, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_empty_tables(spark, empty_tables, ahead, request, job):
    result = ahead(
        request.node, lambda job_name: JOBS[job_name](spark, empty_tables).toArrow()
    )
    assert_same_table(result, run_sql(empty_tables, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", BATCH_INDEPENDENT_JOBS)
def test_matches_sql_across_batches_restarts_and_replay(
    spark, tmp_path, ahead, request, job
):
    def deliver_and_run(job_name):
        inbox = Inbox(tmp_path / job_name / "inbox")
        run = Run(
            spark,
            str(tmp_path / job_name / "output"),
            str(tmp_path / job_name / "checkpoint"),
        )
        for delivery_index, delivery in enumerate(
            split_into_deliveries(make_edge_case_feeds(seed=2))
        ):
            for feed, rows in delivery.items():
                inbox.deliver(feed, rows)
            if delivery_index == 2:
                delete_last_commit(run.checkpoint)
            result = JOBS[job_name](spark, inbox.path, run)
        return (
            inbox,
            result.toArrow(),
            JOBS[job_name](spark, inbox.path, replace(run, read_only=True)).toArrow(),
        )

    inbox, result, read_only_result = ahead(request.node, deliver_and_run)
    assert_same_table(result, run_sql(inbox.path, SQL_BY_JOB[job]))
    assert_same_table(read_only_result, result)
