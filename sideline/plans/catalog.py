"""Discovery of named queries for the CLI and other tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sideline.plans import (
    cleaning,
    dashboard,
    exploration,
    features,
    files,
    quality,
    stored_model,
    streams,
    training,
)

_QUERY_MODULES = (
    files,
    cleaning,
    quality,
    exploration,
    dashboard,
    features,
    training,
    stored_model,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for module in _QUERY_MODULES:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                signature = inspect.signature(function)
                has_query_params = list(signature.parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    has_query_params
                    and signature.return_annotation == "DataFrame"
                    and name[0] != "_"
                ):
                    queries[name] = function
    return queries
