"""Catalog of the named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wireloom.plans import (
    directory,
    hosts,
    learning,
    live,
    records,
    reports,
    training,
    vectors,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            records,
            live,
            vectors,
            training,
            directory,
            reports,
            hosts,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
