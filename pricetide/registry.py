"""Registry of named queries: functions that take a SparkSession and an input directory."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "pricetide.models.queries",
    "pricetide.models.steps",
    "pricetide.plans.queries",
    "pricetide.quality.queries",
    "pricetide.profiling.queries",
    "pricetide.dashboard.queries",
    "pricetide.analytics.queries",
    "pricetide.learning.queries",
    "pricetide.streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module_name in QUERY_MODULES
        for name, member in vars(importlib.import_module(module_name)).items()
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }
