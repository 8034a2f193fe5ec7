"""Launch a job by name with command-line arguments, as a scheduler would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir import cli
from eventweir.folders import make_unique_path
from eventweir.sources.tables import feed_path


def registrations_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch ``registrations_tumbling`` with one-minute windows and read back its output."""
    run_dir = make_unique_path(spark, "launch")
    cli_args = [
        "registrations_tumbling",
        "--input",
        feed_path(data_dir, "server_events"),
        "--param",
        "size=60s",
    ]
    cli.launch(
        spark,
        [
            *cli_args,
            "--output",
            f"{run_dir}/output",
            "--checkpoint",
            f"{run_dir}/checkpoint",
        ],
    )
    return cli.read_result(spark, f"{run_dir}/output")
