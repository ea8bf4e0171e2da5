"""Common column expressions used across reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, trunc


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def not_null(*names: str) -> Column:
    """Return true where all given columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month`."""
    return trunc(date_col, "month").alias("month")


def null_safe_isin(date_col: Column, dates: Iterable[date | None]) -> Column:
    """Check whether a date is in `dates`, where null matches None."""
    dates = set(dates)
    return coalesce(date_col.isin(sorted(dates - {None})), lit(False)) | (
        date_col.isNull() & lit(None in dates)
    )


def sums(*names: str) -> list[Column]:
    """Sum each column, keeping its name. A sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(values: Column | str) -> Column:
    return coalesce(F.sum(values), lit(0))


def as_doubles(*names: str) -> dict[str, Column]:
    """Build casts to double for `withColumns`. Money is summed as exact decimals and reported as doubles."""
    return {name: col(name).cast("double") for name in names}


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")
