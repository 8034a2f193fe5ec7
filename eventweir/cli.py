"""Command-line interface for running a job by name, locally or with ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
import types
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventweir.functions.time import ensure_timezone
from eventweir.jobs.catalog import JOBS, is_resumable, get_job_summary
from eventweir.jobs.messaging.landing import fed_from_topics
from eventweir.schemas import SCHEMAS
from eventweir.session import build_session
from eventweir.sinks.tables import BatchTable
from eventweir.sources.topics import Topic
from eventweir.streaming.run import LIVE_INTERVAL, Run

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# Numeric parameters must be positive, except for these.
_NON_NEGATIVE_PARAMS = {
    "disorder",
    "delays",
    "allowed_lateness",
    "lookback",
    "min_events",
    "percentiles",
}
_UNBOUNDED_PARAMS = {"threshold", "initial_threshold", "lower", "upper", "multiplier"}
_RUN_OPTIONS = "output checkpoint live interval files_per_batch messages_per_batch any_order max_wait".split()


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid."""


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> typing.NoReturn:
        raise UsageError(message)


@dataclass(frozen=True)
class JobRequest:
    """A validated request to run a job. Creating one does not access Spark or the file system."""

    job: Callable[..., DataFrame]
    parameters: dict[str, Any]
    options: argparse.Namespace

    @classmethod
    def from_arguments(cls, argv: Sequence[str]) -> JobRequest:
        """Parse command-line arguments, raising ``UsageError`` for an unknown job or an invalid parameter."""
        options = _build_parser().parse_args(argv)
        if options.job not in JOBS:
            raise UsageError(f"unknown job {options.job}; --help lists them")
        job = JOBS[options.job]
        if is_resumable(job) and options.checkpoint is None:
            raise UsageError(f"{options.job} needs --checkpoint")
        if (options.live or options.topic) and not is_resumable(job):
            raise UsageError(
                f"{options.job} works on stored tables, and can neither run --live nor read a --topic"
            )
        return cls(job, _parse_job_parameters(job, options.param), options)

    def execute(self, spark: SparkSession) -> None:
        """Run the job and publish a new version of the ``result`` table in the output directory."""
        options = self.options
        run = Run(spark, **{name: getattr(options, name) for name in _RUN_OPTIONS})
        topics = {
            feed: Topic(name, options.broker, options.group)
            for feed, name in options.topic
        }
        with _override_shuffle_partitions(spark, options.parallelism), fed_from_topics(
            run, options.input, topics
        ) as run:
            result_df = self.job(
                spark, options.input, *[run] * is_resumable(self.job), **self.parameters
            )
            if not options.skip_result:
                _get_result_table(spark, options.output).publish(result_df)


def launch(spark: SparkSession, argv: Sequence[str]) -> None:
    """Parse ``argv`` and run the requested job in an existing Spark session."""
    JobRequest.from_arguments(argv).execute(spark)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest result published in ``output_dir``."""
    return _get_result_table(spark, output_dir).read()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    try:
        request = JobRequest.from_arguments(sys.argv[1:] if argv is None else argv)
        with build_session(request.options.job) as spark:
            request.execute(spark)
    except ValueError as error:
        print(f"eventweir: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="eventweir",
        description="Run an event-analytics job on Spark.",
        epilog="jobs:\n"
        + "\n".join(_format_job_help(name, job) for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    positive_int = _require_positive(int)
    positive_duration = _require_positive(_parse_duration)
    parser.add_argument("job", help="the name of the job")
    parser.add_argument(
        "--input", required=True, help="the folder of feeds, or the job's only feed"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the job's tables and its result"
    )
    parser.add_argument(
        "--checkpoint", help="the folder from which a streaming job resumes"
    )
    parser.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    parser.add_argument(
        "--parallelism", type=positive_int, help="the number of shuffle partitions"
    )
    parser.add_argument(
        "--live", action="store_true", help="keep running and wait for more input"
    )
    parser.add_argument(
        "--interval",
        type=positive_duration,
        default=LIVE_INTERVAL,
        help="the time between live checkpoints",
    )
    parser.add_argument(
        "--files-per-batch",
        type=positive_int,
        help="the most input files to take in one micro-batch",
    )
    parser.add_argument(
        "--any-order",
        action="store_true",
        help="accept batches that fall behind earlier ones",
    )
    parser.add_argument(
        "--max-wait",
        type=positive_duration,
        help="how far a feed may lag before the other goes on without it",
    )
    parser.add_argument(
        "--topic",
        type=_parse_feed_and_topic,
        action="append",
        default=[],
        metavar="FEED=TOPIC",
        help="a topic as a feed",
    )
    parser.add_argument(
        "--broker",
        help="the Kafka broker of the topics; by default topic_messages stands in",
    )
    parser.add_argument("--group", help="the consumer group for the topics")
    parser.add_argument(
        "--messages-per-batch",
        type=positive_int,
        help="the most messages to take in one micro-batch",
    )
    parser.add_argument(
        "--skip-result", action="store_true", help="only update the job's own tables"
    )
    return parser


def _format_job_help(name: str, job: Callable) -> str:
    param_names = ", ".join(_get_parameter_types(job))
    return f"  {name}{f' ({param_names})' if param_names else ''}\n      {get_job_summary(job)}"


def _get_parameter_types(job: Callable) -> dict[str, Any]:
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: hints[param.name]
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_job_parameters(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    param_types = _get_parameter_types(job)
    parameters = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if name not in param_types or not separator:
            raise UsageError(
                f"bad parameter {name}; expected NAME=VALUE with one of the names {list(param_types)}"
            )
        try:
            parameters[name] = _parse_parameter_value(name, text, param_types[name])
        except ValueError as error:
            raise UsageError(f"bad value for {name}: {error}") from None
    return parameters


def _parse_parameter_value(name: str, text: str, param_type: Any) -> Any:
    """Parse a parameter according to its type annotation. Sequence items are comma-separated."""
    if typing.get_origin(param_type) is types.UnionType:
        return _parse_parameter_value(name, text, typing.get_args(param_type)[0])
    if typing.get_origin(param_type) is Sequence:
        return tuple(
            _parse_parameter_value(name, item, typing.get_args(param_type)[0])
            for item in text.split(",")
        )
    parsers = {
        timedelta: _parse_duration,
        bool: _parse_boolean,
        date: date.fromisoformat,
        datetime: _parse_timestamp,
    }
    value = parsers.get(param_type, param_type)(text)
    if param_type in (int, float, timedelta) and name not in _UNBOUNDED_PARAMS:
        if not (
            value > param_type()
            or (value == param_type() and name in _NON_NEGATIVE_PARAMS)
        ):
            raise ValueError(f"{text} is too small")
    return value


def _parse_feed_and_topic(text: str) -> tuple[str, str]:
    feed, _, topic = text.partition("=")
    if feed not in SCHEMAS or not topic:
        raise ValueError(text)
    return feed, topic


def _parse_duration(text: str) -> timedelta:
    value = pd.Timedelta(text) if text[-1:].isalpha() else pd.NaT
    if value is pd.NaT:
        raise ValueError(
            f"expected a duration with a unit, such as 500ms or 3s, got {text}"
        )
    return value.to_pytimedelta()


def _parse_timestamp(text: str) -> datetime:
    return ensure_timezone(datetime.fromisoformat(text))


def _parse_boolean(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"expected true or false, got {text}")
    return text == "true"


def _require_positive(parse: Callable[[str], Any]) -> Callable[[str], Any]:
    def positive(text: str) -> Any:
        value = parse(text)
        if value <= type(value)():
            raise ValueError(text)
        return value

    return positive


def _get_result_table(spark: SparkSession, output_dir: str) -> BatchTable:
    return BatchTable(spark, f"{output_dir}/result")


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    if partitions is None:
        yield
        return
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(SHUFFLE_PARTITIONS_CONF, partitions)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, original_partitions)
