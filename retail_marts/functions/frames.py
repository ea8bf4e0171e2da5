"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count, first, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_KEYS = 2_000_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so no Python worker starts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df.select("*"),
    )


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into a single row; empty inputs give nulls."""
    union_df = union_by_name(*frames)
    return union_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in union_df.columns)
    )


def run_sql(query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL with DataFrames bound to its `{name}` placeholders."""
    spark = next(iter(frames.values())).sparkSession
    # Spark uncaches any DataFrame bound to a placeholder, so bind a derived one to preserve the caller's cache.
    return spark.sql(query, **{name: df.where("true") for name, df in frames.items()})


def with_row_counts(
    manifest_df: DataFrame, key_col: str, frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Add to each row of `manifest_df` the `row_count` of the DataFrame named in `key_col`, in one Spark job."""
    tagged_df = union_by_name(
        *(df.select(lit(name).alias(key_col)) for name, df in frames.items())
    )
    counts_df = tagged_df.groupBy(key_col).agg(count("*").alias("row_count"))
    return manifest_df.join(counts_df, key_col, "left").fillna({"row_count": 0})


def broadcast_if_few(keys: DataFrame, limit: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Mark a materialized table of bigint keys for broadcast if it has at most `limit` rows; larger ones shuffle."""
    return broadcast(keys) if keys.count() <= limit else keys


@contextmanager
def persisted(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames for reuse within the context. Lineage is kept, so lost partitions can be recomputed."""
    try:
        for df in frames:
            df.persist()
        yield
    finally:
        for df in frames:
            df.unpersist()
