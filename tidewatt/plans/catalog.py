"""Look up ready-to-run jobs and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from tidewatt.plans import (
    analytics,
    ingestion,
    maintenance,
    models,
    monitoring,
    quality,
    serving,
    upserts,
)

_MODULES = (
    ingestion,
    upserts,
    maintenance,
    serving,
    quality,
    analytics,
    monitoring,
    models,
)
_SQL_DIR = files("tidewatt.plans") / "sql"


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all plan modules, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in get_public_functions(module).items()
    }


def has_sql(job_name: str) -> bool:
    """Return whether a job has a reference SQL query. Only jobs with exact results have one."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def get_job_sql(job_name: str) -> str:
    """Return a single DuckDB query that computes a job's result from the input tables."""
    return expand_sql((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with the matching job query or shared fragment, in parentheses."""

    def expand_placeholder(match: re.Match[str]) -> str:
        name = match[1]
        return f"(\n{get_job_sql(name if has_sql(name) else f'shared/{name}')})"

    return re.sub(r"\$([a-z]\w*)", expand_placeholder, sql)
