"""Registry of all built-in queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekahead.queries import (
    evaluation,
    forecasts,
    indicators,
    ingest,
    models,
    preparation,
    signals,
    streams,
    universe,
    weekly,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    universe,
    ingest,
    indicators,
    weekly,
    signals,
    preparation,
    models,
    evaluation,
    forecasts,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
