"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardiosift.queries import (
    evaluation,
    preparation,
    profiling,
    scoring,
    streams,
    training,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            profiling,
            preparation,
            evaluation,
            scoring,
            workbooks,
            streams,
            training,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(query) is module and not name.startswith("_")
    }
