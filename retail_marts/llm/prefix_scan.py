"""Distributed prefix scan for tables too large for a single window partition."""

from __future__ import annotations

from collections.abc import Mapping
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit


def exclusive_prefix_scan(
    df: DataFrame,
    group_col: str,
    order_col: str,
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of non-negative columns over all preceding rows, or 0 if there are none.

    `sums` and `maxima` map output names to input columns. Rows are ordered by `group_col`, then `order_col`.
    Each group is scanned independently and offset by a scan over the group totals, so the single-partition
    window processes only one row per group.
    """
    scans = [(name, column, F.sum, add) for name, column in sums.items()]
    scans += [
        (name, column, F.max, greatest) for name, column in (maxima or {}).items()
    ]
    preceding_groups = Window.orderBy(group_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(group_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    totals = df.groupBy(group_col).agg(
        *(agg_fn(column).alias(name) for name, column, agg_fn, _ in scans)
    )
    offsets = totals.withColumns(
        {name: agg_fn(name).over(preceding_groups) for name, _, agg_fn, _ in scans}
    )
    return df.join(offsets, group_col).withColumns(
        {
            name: combine_fn(
                coalesce(name, lit(0)),
                coalesce(agg_fn(column).over(preceding_rows), lit(0)),
            )
            for name, column, agg_fn, combine_fn in scans
        }
    )
