"""Parquet streaming sources for the raw tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from retail_marts.sources.tables import SCHEMAS, read_table, table_path

MIN_ROWS_PER_FILE = 250_000


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in `folder`, using the raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, staging_dir: str, batches: int = 3
) -> DataFrame:
    """Backfill from a stored table in approximately `batches` micro-batches.

    Micro-batches consume whole files, so the table is read in place only if it has enough files.
    Otherwise, its rows are first copied into smaller files in `staging_dir`, which must not exist yet.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if len(df.inputFiles()) < max(batches, 2):
        rows_per_batch = max(1, math.ceil(df.count() / batches))
        # Write enough files per batch to use the cluster's parallelism, while avoiding small files.
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(rows_per_batch / MIN_ROWS_PER_FILE),
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / files_per_batch)
        ).parquet(staging_dir)
        df = spark.read.schema(df.schema).parquet(staging_dir)
        folder = staging_dir
    return watch_folder(
        spark, folder, table, max(1, round(len(df.inputFiles()) / batches))
    )
