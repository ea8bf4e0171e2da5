"""Approximate distinct web user counts over any date range, using daily HyperLogLog sketches.

Daily distinct counts are not additive, but their sketches can be merged.
Once the sketches are stored, any range can be queried without rescanning the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from retail_marts.functions.columns import not_null
from retail_marts.periods import Period

# 2 ** 15 registers: at most 32 KiB a day, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15


def daily_user_sketches(web_events: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of user IDs for each `date` with users."""
    return (
        web_events.filter(not_null("user_id", "ts"))
        .groupBy(col("ts").cast("date").alias("date"))
        .agg(hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_period_users(sketches: DataFrame, period: Period) -> DataFrame:
    """Return the estimated distinct user count for `period` as a single row."""
    period_sketches = sketches.filter(col("date").between(period.start, period.end))
    return period_sketches.agg(_estimate_distinct_count(col("sketch")).alias("users"))


def estimate_rolling_users(
    sketches: DataFrame, window_sizes: Sequence[int] = (1, 7, 31)
) -> DataFrame:
    """Estimate distinct users over trailing windows (1, 7 and 31 days by default) ending on each day with users."""
    age = col("age")
    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
        )
        .groupBy(date_add("date", age).alias("date"))
        .agg(
            F.min(age).alias("age"),
            *(
                _estimate_distinct_count(when(age < days, col("sketch"))).alias(
                    f"users_{days}d"
                )
                for days in window_sizes
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))
