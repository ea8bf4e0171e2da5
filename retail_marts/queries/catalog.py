"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from retail_marts.queries import (
    appointments,
    coupons,
    deals,
    exports,
    journeys,
    members,
    models,
    newsletters,
    pilot,
    quality,
    social,
    streams,
    warehouse,
    web,
)

MODULES = (
    deals,
    coupons,
    members,
    newsletters,
    social,
    appointments,
    web,
    pilot,
    journeys,
    models,
)
MODULES += (quality, exports, warehouse, streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB reference SQL for a query with its default arguments, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
