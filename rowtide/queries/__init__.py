"""Predefined queries over the inventory dataset; each takes a SparkSession and a data directory.

Queries configure the generic jobs in `plans` and `streaming` with tables, dates and thresholds.
Any output is written to a new directory in shared storage. Where a query can be expressed in SQL, a
constant next to the function holds the DuckDB equivalent, and the tests compare their results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, _is_query)
    }


def _is_query(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and list(inspect.signature(member).parameters) == [
        "spark",
        "sf_dir",
    ]
