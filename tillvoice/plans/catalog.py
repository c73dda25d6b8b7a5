"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillvoice.plans import (
    enrichment,
    intake,
    learning,
    loading,
    quality,
    reports,
    steps,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            intake,
            enrichment,
            streams,
            quality,
            reports,
            learning,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
