"""Named query discovery for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagewright.queries import (
    benchmarks,
    blocks,
    dumps,
    events,
    loads,
    logs,
    models,
    revisions,
    stage,
)

QUERY_MODULES = (
    dumps,
    blocks,
    stage,
    loads,
    revisions,
    events,
    logs,
    benchmarks,
    models,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def get_duckdb_sql(query: Callable) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
