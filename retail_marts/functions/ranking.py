"""Assign consecutive 1-based row numbers in a `position` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from retail_marts.functions.frames import run_sql

SEARCH_STEPS = 14
MIN_ROWS_PER_RANGE = 20_000


def rank_summary(summary_df: DataFrame, *order_by: Column) -> DataFrame:
    """Number the rows of an inherently small summary, such as one row per service, in a single task."""
    return summary_df.withColumn(
        "position", row_number().over(Window.orderBy(*order_by))
    )


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top `n` rows with their positions. Each task emits only its local top `n`."""
    return rank_summary(df.orderBy(*order_by).limit(n), *order_by).select(
        "position", *df.columns
    )


def number_rows_sql(
    relation: str, sort_key: str, min_rows_per_range: int = MIN_ROWS_PER_RANGE
) -> str:
    """Build SQL that numbers a relation of any size by `sort_key`: ascending expressions that form a unique key.

    An unpartitioned window would sort everything in one task. Instead, the keys with the lowest
    hashes serve as boundaries of roughly equal-sized ranges, regardless of skew. Each range is
    numbered independently and offset by the row count of the preceding ranges. The boundaries depend
    only on the data, so they are stable across task retries. Rows are assigned to ranges by binary
    search. There are at most `2 ** SEARCH_STEPS` ranges, which caps the size of both the boundary
    array and the broadcast offsets.
    """
    max_boundary_hash = 2**64 // min_rows_per_range - 2**63 - 1
    steps = ", ".join(str(2**bit) for bit in reversed(range(SEARCH_STEPS)))
    range_index = f"aggregate(array({steps}), 0, (at, step) -> at + if(get(cuts, at + step - 1) <= sort_key, step, 0))"
    # `explode` separates the key computation from the binary search. In a shared projection, Spark would
    # either recompute the key at every step or copy the boundary array into every row.
    return f"""
        WITH keyed AS (SELECT *, explode(array(struct({sort_key}))) AS sort_key FROM {relation}),
        cuts AS (
            SELECT sort_key FROM keyed WHERE xxhash64(sort_key) <= {max_boundary_hash}
            ORDER BY xxhash64(sort_key), sort_key LIMIT {2**SEARCH_STEPS - 1}
        ),
        ranged AS (
            SELECT * EXCEPT (cuts), {range_index} AS key_range
            FROM (SELECT *, (SELECT sort_array(collect_list(sort_key)) FROM cuts) AS cuts FROM keyed)
        ),
        shifts AS (
            SELECT key_range, sum(count(*)) OVER (ORDER BY key_range) - count(*) AS rows_before
            FROM ranged GROUP BY key_range
        )
        SELECT /*+ BROADCAST(shifts) */ * EXCEPT (sort_key, key_range, rows_before),
            rows_before + row_number() OVER (PARTITION BY key_range ORDER BY sort_key) AS position
        FROM ranged LEFT JOIN shifts USING (key_range)
    """


def number_rows(
    df: DataFrame, sort_key: str, min_rows_per_range: int = MIN_ROWS_PER_RANGE
) -> DataFrame:
    """Number the rows of a DataFrame using `number_rows_sql`."""
    return run_sql(number_rows_sql("{rows}", sort_key, min_rows_per_range), rows=df)
