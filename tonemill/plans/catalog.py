"""Registry of named queries."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tonemill.plans import (
    cleaning,
    datasets,
    features,
    ingestion,
    run_logs,
    scoring,
    streams,
    training,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    datasets,
    cleaning,
    vocabulary,
    features,
    scoring,
    training,
    run_logs,
    streams,
)


def discover_queries(modules: Sequence[ModuleType] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in definition order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
