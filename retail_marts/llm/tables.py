"""Schemas and reader for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.sources.paths import SharedPath
from retail_marts.sources.tables import table_path

MIN_BYTES_PER_TASK = 2**20
ROW_GROUP_BYTES = 2**27

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the Parquet file or directory `<data_dir>/<name>.parquet`.

    A single documents file small enough to be one row group is repartitioned first,
    since all its text could otherwise be processed on one core.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    file_size = SharedPath(spark, path).file_size()
    n_partitions = min(
        file_size // MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if name == "documents" and n_partitions > 1 and file_size <= ROW_GROUP_BYTES
        else df
    )
