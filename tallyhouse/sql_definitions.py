"""Load the reference SQL used to independently validate a job's output in DuckDB."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_sql_definition(job: Callable, name: str | None = None) -> str | None:
    """Read ``<name>.sql`` next to the job's module, if present. ``name`` defaults to the job name."""
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
