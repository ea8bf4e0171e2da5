"""Streaming ingestion of deal export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, get, lit, when

from retail_marts.functions.csv_lines import undouble_quotes
from retail_marts.functions.frames import persisted, union_by_name
from retail_marts.functions.parsing import blank_to_null, parse
from retail_marts.operators.export_audits import (
    export_layouts,
    is_blank_line,
    line_fields,
)
from retail_marts.sources.tables import DEAL_EXPORT_TYPES, TEXT, WHOLE, columns
from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming.job import StreamJob

LOADED_LINES = "raw.deal_lines"
QUARANTINED_LINES = "review.quarantined_deal_lines"


def parse_deal_lines(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Parse non-blank deal export lines in any CSV dialect into typed columns, a `status` and the raw `line`.

    A value that fails to parse becomes null, and its line is marked 'quarantined'.
    """
    positions = {
        f"{name}_at": array_position("header_fields", name).cast("int") - 1
        for name in DEAL_EXPORT_TYPES
    }
    layouts_df = export_layouts(
        export_files.filter(col("target_table") == "deal_uses")
    ).withColumns(positions)
    raw_columns = {
        f"{name}_text": blank_to_null(get("fields", col(f"{name}_at")))
        for name in DEAL_EXPORT_TYPES
    }
    parsed_columns = {
        name: (
            undouble_quotes(col(f"{name}_text"))
            if dtype == TEXT
            else parse(f"{name}_text", dtype)
        )
        for name, dtype in DEAL_EXPORT_TYPES.items()
    }
    has_parse_error = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)"
        for name, dtype in DEAL_EXPORT_TYPES.items()
        if dtype != TEXT
    )
    status = when(expr(has_parse_error), "quarantined").otherwise("loaded")
    return (
        export_lines.join(layouts_df, "export_name")
        .filter(~is_blank_line())
        .withColumn("fields", line_fields())
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
        .select(
            "line_id", "export_name", status.alias("status"), *parsed_columns, "line"
        )
    )


class DealExportIngest(StreamJob):
    """Load valid deal export lines into `LOADED_LINES`, and invalid ones with raw text into `QUARANTINED_LINES`."""

    source_table = "export_lines"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        export_files: DataFrame,
    ):
        """Create any missing target tables. `export_files` must list each export by the time its lines arrive."""
        super().__init__(spark, folder)
        self.warehouse = warehouse
        self.export_files = export_files
        column_types = {"line_id": WHOLE, "export_name": TEXT, **DEAL_EXPORT_TYPES}
        warehouse.create_if_missing(LOADED_LINES, columns(**column_types))
        warehouse.create_if_missing(
            QUARANTINED_LINES, columns(**column_types, line=TEXT)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_deal_lines(self.export_files, batch_df)
        with persisted(parsed_df):
            for table_name, df in _split_by_target_table(parsed_df).items():
                self.warehouse.append(table_name, df, self._batch_name(batch_id))

    def is_stored(self, batch_id: int) -> bool:
        return self.warehouse.has_batch(QUARANTINED_LINES, self._batch_name(batch_id))

    def result(self) -> DataFrame:
        loaded_df = self.warehouse.table(LOADED_LINES).withColumn(
            "status", lit("loaded")
        )
        quarantined_df = self.warehouse.table(QUARANTINED_LINES).withColumn(
            "status", lit("quarantined")
        )
        return union_by_name(loaded_df, quarantined_df).select(
            "line_id", "export_name", "status", *DEAL_EXPORT_TYPES
        )

    def _batch_name(self, batch_id: int) -> str:
        return f"{self.query_id()}-{batch_id}"


def _split_by_target_table(parsed_df: DataFrame) -> dict[str, DataFrame]:
    is_loaded = col("status") == "loaded"
    return {
        LOADED_LINES: parsed_df.filter(is_loaded).drop("status", "line"),
        QUARANTINED_LINES: parsed_df.filter(~is_loaded).drop("status"),
    }
