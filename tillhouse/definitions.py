"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

The queries are stored in the ``sql`` directory next to each job and read views named after the
source files. They favour clarity over speed, and the tests compare the Spark jobs against them.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    path = files(package) / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None
