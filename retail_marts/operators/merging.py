"""Compute and apply the changes needed to merge an overlapping export into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.parsing import blank_to_null
from retail_marts.operators.profiling import text_columns

MAX_COPIES_PER_TASK = 100_000


def compute_upserts(
    target: DataFrame, source: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Return the latest source record per non-null `key`, with its merge `action`: 'updated' or 'inserted'."""
    latest = (
        source.filter(not_null(key))
        .groupBy(key)
        .agg(max_by(struct(*target.columns), order_col).alias("record"))
    )
    existing_keys = target.select(key, lit("updated").alias("action")).distinct()
    return (
        latest.join(existing_keys, key, "left")
        .select("record.*", "action")
        .fillna({"action": "inserted"})
    )


def apply_upserts(target: DataFrame, upserts: DataFrame, key: str) -> DataFrame:
    """Apply the output of `compute_upserts`, inserting new keys and replacing all rows of each matched key."""
    return (
        target.join(upserts, key, "left_anti")
        .unionByName(upserts.drop("action"))
        .select(*target.columns)
    )


def find_missing_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return distinct rows more frequent in the source than in the keyless target, with the difference as `added`."""
    combined = union_by_name(
        source.withColumn("added", lit(1)),
        _normalize_blanks(target).withColumn("added", lit(-1)),
    )
    return (
        combined.groupBy(*target.columns)
        .agg(F.sum("added").alias("added"))
        .filter(col("added") > 0)
    )


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_task: int = MAX_COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row by its `count_col` value, which must be positive. Large counts are split across tasks."""
    return (
        df.withColumn(
            "_first", explode(sequence(lit(1), count_col, lit(copies_per_task)))
        )
        .repartition(*df.columns, "_first")
        .withColumn(
            "_copy",
            explode(
                sequence(
                    "_first", least(col("_first") + copies_per_task - 1, count_col)
                )
            ),
        )
        .drop(count_col, "_first", "_copy")
    )


def count_row_occurrences(merged: DataFrame, additions: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct row in a merged table, along with the `added` count from `find_missing_rows`."""
    combined = union_by_name(
        _normalize_blanks(merged).withColumn("copies", lit(1)), additions
    )
    return combined.groupBy(*merged.columns).agg(
        count("copies").alias("copies"), sum_or_zero("added").alias("added")
    )


def _normalize_blanks(df: DataFrame) -> DataFrame:
    """Convert blank strings to null for comparison with an export, which cannot distinguish the two."""
    return df.withColumns({name: blank_to_null(col(name)) for name in text_columns(df)})
