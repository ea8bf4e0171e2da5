"""Data quality checks that list raw-table issues the reports leave uncorrected, so they can be fixed at the source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc,
    expr,
    first,
    lit,
    trim,
    when,
)

from retail_marts.functions.columns import sum_or_zero
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.parsing import is_filled, parse_date

# String columns that reports use as grouping keys.
REPORT_KEYS = {
    "deal_uses": ("pricing_code", "category"),
    "members": ("city",),
    "coupons": ("coupon_code", "campaign"),
    "posts": ("platform", "post_type"),
    "follower_counts": ("platform",),
    "appointments": ("service",),
    "customer_segments": ("segment",),
    "web_events": ("event_name", "source", "device"),
}


def spelling_variants(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = REPORT_KEYS
) -> DataFrame:
    """Find grouping key values that differ only in case, leading or trailing spaces, or Unicode form.

    Each variant `value` is returned with its count (`rows`) and the most frequent equivalent (`usual_value`).
    """
    cells = union_by_name(
        *(
            tables[table]
            .unpivot([], list(columns), "column_name", "value")
            .withColumn("table_name", lit(table))
            for table, columns in keys.items()
        )
    )
    variant_window = Window.partitionBy(
        "table_name", "column_name", collate(trim("value"), "UNICODE_CI")
    )
    frequency_window = variant_window.orderBy(desc("rows"), "value")
    return (
        cells.filter(is_filled(col("value")))
        .groupBy("table_name", "column_name", "value")
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                f"usual_{name}": first(name).over(frequency_window)
                for name in ("value", "rows")
            }
        )
        .filter(col("value") != col("usual_value"))
    )


def coupon_ledger_audit(coupons: DataFrame) -> DataFrame:
    """Compute data quality metrics for the coupon ledger per campaign.

    Counts exact duplicates, rows without a valid date, and unbalanced rows, where sent differs
    from redeemed + expired + outstanding. `unaccounted` is the net number of coupons that do not
    reconcile, and `repeated_revenue` is the revenue added by duplicates.
    """
    row_count = col("copies")
    duplicate_count = col("copies") - 1
    imbalance = expr(
        "coalesce(sent, 0) - coalesce(redeemed, 0) - coalesce(expired, 0) - coalesce(outstanding, 0)"
    )
    return (
        coupons.groupBy(*coupons.columns)
        .agg(count("*").alias("copies"))
        .groupBy("campaign")
        .agg(
            F.sum(row_count).alias("rows"),
            F.sum(duplicate_count).alias("repeated_rows"),
            sum_or_zero(when(parse_date("date").isNull(), row_count)).alias(
                "undated_rows"
            ),
            sum_or_zero(when(imbalance != 0, row_count)).alias("unbalanced_rows"),
            F.sum(imbalance * row_count).alias("unaccounted"),
            sum_or_zero(col("revenue") * duplicate_count)
            .cast("double")
            .alias("repeated_revenue"),
        )
    )
