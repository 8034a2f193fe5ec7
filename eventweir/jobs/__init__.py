"""Built-in jobs for the feeds of a web shop, a game server and a message broker.

A job is a function ``job(spark, data_dir)`` that returns its result; its parameters are keyword arguments.
A job that writes also takes a ``Run``, which sets its output and checkpoint locations and whether it runs
continuously. Without one, it processes the available input once, using new directories under the shared directory.

Unless a job documents otherwise, strings are compared exactly and duplicate events are not removed.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``job`` with default parameters, or ``None`` if it has none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
