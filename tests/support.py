"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from retail_marts.sources.tables import SCHEMAS
from retail_marts.sources.warehouse import Warehouse

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with a raw table's schema. Omitted columns are null; pass decimals as strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    input_schema = pa.schema(
        field.with_type(pa.string()) if pa.types.is_decimal(field.type) else field
        for field in schema
    )
    return pa.Table.from_pylist(list(rows), input_schema).cast(schema)


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_csv(path: Path, *lines: str) -> str:
    """Write a CSV that mimics a spreadsheet export: UTF-8 BOM, CRLF line endings and no trailing newline."""
    path.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    return str(path)


def make_failing_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame whose last task fails after the other partitions have been written."""
    return spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('simulated failure'), id) AS id"
    )


def stop(*args: object, **kwargs: object) -> None:
    """Raise InterruptedError to simulate a job being killed at the patched step."""
    raise InterruptedError("simulated stop")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the warehouse's catalog entries and reopen it, simulating a new process without a metastore."""
    for database in warehouse.spark.catalog.listDatabases(f"{warehouse.name}_*"):
        warehouse.spark.sql(f"DROP DATABASE {database.name} CASCADE")
    return Warehouse(warehouse.spark, str(warehouse.root))


def reopen_after_retention(warehouse: Warehouse) -> Warehouse:
    """Delete superseded folders and reopen the warehouse. Use only on a warehouse owned by the calling test."""
    for folder in warehouse.superseded_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    return reopen_warehouse(warehouse)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = (
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that `actual` has the same columns, types and rows as the result of `sql` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual, expected.fetchall())


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
