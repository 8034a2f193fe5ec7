"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from eventweir.jobs.game import ingest, matches, players, registrations
from eventweir.jobs.messaging import lines, people, topics
from eventweir.jobs.numbers import arithmetic
from eventweir.jobs.shop import (
    alerts,
    audience,
    carts,
    correlation,
    feeds,
    lateness,
    predictions,
    reports,
    traffic,
    tuning,
    users,
)

_MODULES = (
    *(registrations, ingest, players, matches),
    *(
        traffic,
        lateness,
        feeds,
        alerts,
        users,
        carts,
        correlation,
        audience,
        predictions,
        reports,
        tuning,
    ),
    *(topics, people, lines),
    arithmetic,
)

# A job is any public function defined in these modules whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def is_resumable(job: Callable) -> bool:
    """Return whether the job accepts a ``Run``, meaning it persists its output and resumes when rerun."""
    return "run" in inspect.signature(job).parameters


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring as its summary."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "`")
