"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lanewise.queries import (
    csv_export,
    dashboard,
    features,
    messages,
    models,
    monitoring,
    places,
    streams,
    tables,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    csv_export,
    tables,
    features,
    models,
    messages,
    streams,
    dashboard,
    traffic,
    places,
    monitoring,
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB statement, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
