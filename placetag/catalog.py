"""Discovery of named queries for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from placetag import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Find all functions in the job packages that take ``(spark, sf_dir)`` and return a DataFrame, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "sf_dir"]
                    and signature.return_annotation == "DataFrame"
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
