"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.queries import (
    extracts,
    health,
    jobs,
    marks,
    metrics,
    models,
    quality,
    stored_tables,
    streams,
    summaries,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    metrics,
    extracts,
    quality,
    marks,
    stored_tables,
    summaries,
    health,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
