"""Tests for launching jobs by name from the CLI."""

from __future__ import annotations

import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from eventweir import cli
from eventweir.jobs import get_equivalent_sql
from eventweir.jobs.catalog import JOBS
from eventweir.jobs.game.launch import registrations_per_minute
from eventweir.schemas import PLAYER_REGISTERED
from tests.compare import assert_same_table, run_sql
from tests.feeds import at, collect_sorted_rows


@pytest.fixture
def places(inbox, run) -> list[str]:
    return [
        "--input",
        inbox.path,
        "--output",
        run.output,
        "--checkpoint",
        run.checkpoint,
    ]


def test_launched_job_matches_equivalent_sql(spark, small_tables):
    result_df = registrations_per_minute(spark, small_tables)
    assert_same_table(
        result_df.toArrow(),
        run_sql(small_tables, get_equivalent_sql(registrations_per_minute)),
    )


def test_relaunch_is_idempotent_until_new_input_arrives(spark, inbox, run, places):
    arguments = [
        "registrations_tumbling",
        *places,
        "--parallelism",
        "2",
        "--param",
        "size=1min",
    ]
    inbox.deliver("server_events", [{"event_type": PLAYER_REGISTERED, "ts": at(59)}])
    for _ in range(2):
        cli.launch(spark, arguments)
        assert collect_sorted_rows(cli.read_result(spark, run.output)) == [(0, 60, 1)]
    inbox.deliver("server_events", [{"event_type": PLAYER_REGISTERED, "ts": at(1)}])
    cli.launch(spark, arguments)
    assert collect_sorted_rows(cli.read_result(spark, run.output)) == [(0, 60, 2)]
    assert collect_sorted_rows(
        spark.read.load(run.checkpoint, format="state-metadata"), "numPartitions"
    ) == [(2,)]
    assert spark.conf.get(cli.SHUFFLE_PARTITIONS_CONF) == "8"


def test_batch_job_does_not_require_checkpoint(spark, inbox, run):
    inbox.deliver("number_feed", [{"n": -4}, {"n": 5}])
    cli.launch(
        spark, ["even_number_arithmetic", "--input", inbox.path, "--output", run.output]
    )
    assert collect_sorted_rows(cli.read_result(spark, run.output)) == [
        (1, -4, -8, 4, 0, -1, -4 / 3)
    ]


@pytest.mark.parametrize(
    ("job", "assignment", "value"),
    [
        (
            "watermark_delay_tradeoff",
            "delays=0s,250ms",
            (timedelta(0), timedelta(milliseconds=250)),
        ),
        ("cart_view_interval_inclusive", "lower=-5s", timedelta(seconds=-5)),
        ("cart_view_interval_inclusive", "include_upper=false", False),
        ("cart_daily_archive", "first=2025-03-03", date(2025, 3, 3)),
        ("quantity_alerts", "threshold=-1", -1),
        ("watched_user_side_output", "user=a=b", "a=b"),
    ],
)
def test_parameters_are_parsed_by_type(places, job, assignment, value):
    assert list(
        cli.JobRequest.from_arguments(
            [job, *places, "--param", assignment]
        ).parameters.values()
    ) == [value]


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["registrations_tumbling", "--param", "colour=red"],
        ["registrations_tumbling", "--param", "size"],
        ["registrations_tumbling", "--param", "size=60"],
        ["registrations_tumbling", "--param", "size=soon"],
        ["registrations_tumbling", "--param", "size=0s"],
        ["registrations_tumbling", "--param", "disorder=-1s"],
        ["registrations_tumbling", "--parallelism", "0"],
        ["cart_count_trigger", "--param", "every=0"],
        ["cart_lateness_audit", "--live"],
        ["cart_lateness_audit", "--topic", "cart_events=events"],
        ["quantity_alerts", "--topic", "no_such_feed=events"],
    ],
    ids=" ".join,
)
def test_invalid_arguments_are_rejected_before_any_write(
    tmp_path, places, capsys, arguments
):
    assert cli.main([*arguments, *places]) == 2
    assert capsys.readouterr().err.startswith("eventweir: ")
    assert not list(tmp_path.iterdir())


def test_invalid_parameter_combination_leaves_no_files(spark, inbox, tmp_path, places):
    inbox.deliver("server_events", [])
    parameters = "--param=size=1s", "--param=slide=3s", "--param=disorder=0s"
    with pytest.raises(ValueError, match="slide"):
        cli.launch(spark, ["registrations_sliding", *places, *parameters])
    assert list(tmp_path.iterdir()) == [Path(inbox.path)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_documented_parameters_match_job_defaults(places):
    entries = (
        (Path(__file__).parent.parent / "docs" / "jobs.md")
        .read_text()
        .split("\n- **`")[1:]
    )
    documented = {
        entry.partition("`")[0]: entry.partition("\n\n")[0].partition("Parameters:")[2]
        for entry in entries
    }
    assert list(documented) == [name for name in JOBS if not name.endswith("_resumed")]
    for name, params_text in documented.items():
        assignments = [
            f"--param={assignment}"
            for assignment in re.findall(r"`(\w+=[^`]+)`", params_text)
        ]
        defaults = {
            key: value
            for key, value in (JOBS[name].__kwdefaults__ or {}).items()
            if value is not None
        }
        assert (
            cli.JobRequest.from_arguments([name, *places, *assignments]).parameters
            == defaults
        )
