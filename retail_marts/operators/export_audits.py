"""Data quality checks on all pending exports in the inbox, run before any of them is loaded.

All exports are read in one pass regardless of CSV dialect: each line is split on its export's
delimiter. `export_files` has one row per export, so it is small enough for Spark to broadcast
automatically, and the lines of a large export are never shuffled into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_union,
    collect_list,
    count,
    explode,
    get,
    inline,
    lag,
    map_from_entries,
    map_keys,
    regexp_instr,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.functions.csv_lines import (
    blank_line_pattern,
    csv_fields,
    field_count,
    undouble_quotes,
)
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.parsing import is_filled
from retail_marts.operators.profiling import profile_cells

BYTE_ORDER_MARK = "\ufeff"
LINE_CLASSES = ("blank", "short", "long", "good")


def export_layouts(export_files: DataFrame) -> DataFrame:
    """Parse each export's header into layout metadata.

    Adds `header_fields` and their count, `width`; the named `columns` as (`position`, `column_name`,
    `is_date`) structs; and `blank_pattern`, which matches lines with no value in any named column.
    """
    header = regexp_replace("header", f"^{BYTE_ORDER_MARK}", "")

    def build_column_metadata(name: Column, position: Column) -> Column:
        is_date = array_contains("date_columns", name).eqNullSafe(True)
        return struct(
            position.alias("position"),
            name.alias("column_name"),
            is_date.alias("is_date"),
        )

    named_columns = F.filter(
        transform("header_fields", build_column_metadata),
        lambda col: is_filled(col["column_name"]),
    )
    return (
        export_files.withColumn(
            "header_fields",
            transform(csv_fields(header, F.col("sep")), undouble_quotes),
        )
        .withColumn("columns", named_columns)
        .withColumn("width", size("header_fields"))
        .withColumn(
            "blank_pattern",
            blank_line_pattern(transform("header_fields", is_filled), F.col("sep")),
        )
    )


def is_blank_line() -> Column:
    """Check whether a line is blank. The line must be joined to its `export_layouts` row."""
    # `rlike` would recompile a non-literal pattern for every row.
    return regexp_instr("line", F.col("blank_pattern")) > 0


def line_fields() -> Column:
    """Split a line into CSV fields. The line must be joined to its `export_layouts` row."""
    return csv_fields(F.col("line"), F.col("sep"))


def classify_lines(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Assign each line a `line_class`: blank, else short or long relative to the header's field count, else good."""
    width_diff = F.col("surplus")
    line_class = (
        when(is_blank_line(), "blank")
        .when(width_diff < 0, "short")
        .when(width_diff > 0, "long")
        .otherwise("good")
    )
    return (
        export_lines.join(export_layouts(export_files), "export_name")
        .withColumn(
            "surplus", field_count(F.col("line"), F.col("sep")) - F.col("width")
        )
        .select("export_name", "line_id", line_class.alias("line_class"), "line")
    )


def malformed_lines(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    return classify_lines(export_files, export_lines).filter(
        F.col("line_class").isin("short", "long")
    )


def structure_report(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Report each export's column counts, line counts by class, duplicate line count, and whether it is loadable."""
    occurrences = F.col("copies")
    grouped_lines = classify_lines(export_files, export_lines).groupBy(
        "export_name", "line_class", "line"
    )
    column_counts = export_layouts(export_files).selectExpr(
        "export_name",
        "size(columns) AS named_columns",
        "width - size(columns) AS unnamed_columns",
    )
    return (
        union_by_name(column_counts, grouped_lines.agg(count("*").alias("copies")))
        .groupBy("export_name")
        .agg(
            F.max("named_columns").alias("named_columns"),
            F.max("unnamed_columns").alias("unnamed_columns"),
            sum_or_zero(occurrences).alias("total_lines"),
            *(
                sum_or_zero(when(F.col("line_class") == name, occurrences)).alias(
                    f"{name}_lines"
                )
                for name in LINE_CLASSES
            ),
            sum_or_zero(when(F.col("line_class") != "blank", occurrences - 1)).alias(
                "repeated_lines"
            ),
        )
        .withColumn("loadable", F.col("total_lines") > F.col("blank_lines"))
    )


def date_parse_audit(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Report header presence, value count, parse failures and date range for each export's date columns."""
    profiles = _profile_export_columns(
        export_layouts(export_files), export_lines, dates=True
    )
    expected_columns = export_files.select(
        "export_name", explode(array_distinct("date_columns")).alias("column_name")
    )
    return (
        expected_columns.join(profiles, ["export_name", "column_name"], "left")
        .selectExpr(
            "export_name",
            "column_name",
            "filled IS NOT NULL AS present",
            "filled",
            "bad_dates AS failed",
            "first_date",
            "last_date",
        )
        .fillna(0, ["filled", "failed"])
    )


def numeric_column_profile(
    export_files: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Count leading-zero and non-numeric values in each export's non-date columns, and sum the numeric columns."""
    profiles = _profile_export_columns(
        export_layouts(export_files), export_lines, dates=False
    )
    return profiles.select(
        "export_name",
        "column_name",
        "filled",
        "leading_zero",
        "not_numeric",
        "is_numeric",
        "total",
    )


def export_schema_drift(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Detect columns added, removed or retyped between consecutive full exports of the same table.

    Exports without records would be rejected on load, so they are excluded from both sides of the comparison.
    """
    full_exports = export_files.filter(F.col("load_mode") == "replace")
    column_type = (
        when(F.col("is_date"), "date")
        .when(F.col("is_numeric"), "number")
        .otherwise("text")
    )
    schemas = (
        _profile_export_columns(export_layouts(full_exports), export_lines)
        .groupBy("export_name")
        .agg(
            map_from_entries(collect_list(struct("column_name", column_type))).alias(
                "types"
            ),
            F.sum("filled").alias("filled"),
        )
        .filter(F.col("filled") > 0)
    )
    arrival_window = Window.partitionBy("target_table").orderBy(
        "received", "export_name"
    )
    old_type = F.col("old_type")
    new_type = F.col("new_type")
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .when(old_type != new_type, "retyped")
    )
    return (
        schemas.join(full_exports, "export_name")
        .withColumn(
            "previous", lag(struct("export_name", "types")).over(arrival_window)
        )
        .withColumn(
            "column_name",
            explode(array_union(map_keys("types"), map_keys("previous.types"))),
        )
        .withColumn("old_type", try_element_at("previous.types", "column_name"))
        .withColumn("new_type", try_element_at("types", "column_name"))
        .withColumns(
            {"previous_export": F.col("previous.export_name"), "change": change}
        )
        .filter(not_null("change"))
        .select(
            "export_name",
            "column_name",
            "previous_export",
            "change",
            "old_type",
            "new_type",
        )
    )


def _profile_export_columns(
    layouts: DataFrame, export_lines: DataFrame, dates: bool | None = None
) -> DataFrame:
    """Run `profile_cells` on each export's named columns: all (`dates=None`), dates (True) or non-dates (False)."""
    if dates is not None:
        layouts = layouts.withColumn(
            "columns", F.filter("columns", lambda col: col["is_date"] == dates)
        )
    cells = (
        export_lines.join(layouts, "export_name")
        .withColumn("fields", line_fields())
        .select("export_name", "fields", inline("columns"))
        .withColumn("value", get("fields", F.col("position")))
    )
    # Add one null cell per column so that exports without lines still appear in the result.
    placeholders = layouts.select("export_name", inline("columns"))
    return profile_cells(
        union_by_name(cells, placeholders), "export_name", "column_name"
    ).drop("cells")
