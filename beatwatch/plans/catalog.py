"""Catalog of named queries used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from beatwatch.plans import (
    audits,
    dashboard,
    estimates,
    feed,
    hotspots,
    maps,
    streams,
    threats,
    trends,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    feed,
    streams,
    threats,
    dashboard,
    maps,
    hotspots,
    audits,
    trends,
    estimates,
    upkeep,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def cross_check_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
