"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    analytics,
    arrivals,
    landing,
    live,
    modeling,
    monitoring,
    refining,
    reporting,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    landing,
    arrivals,
    refining,
    reporting,
    analytics,
    monitoring,
    live,
    modeling,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name, in module order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
