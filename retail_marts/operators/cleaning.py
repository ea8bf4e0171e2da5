"""Parse text exports into typed records and conform raw tables to the schemas the marts expect."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType, DecimalType, StructType

from retail_marts.functions.columns import quoted
from retail_marts.functions.parsing import blank_to_null, parse, parse_sql
from retail_marts.operators.profiling import profile_columns, text_columns
from retail_marts.sources.tables import (
    DATE,
    MONEY,
    MAX_DECIMAL_PLACES,
    REAL,
    SCHEMAS,
    TEXT,
    WHOLE,
)

# Maps standard newsletter column names to the names used in the mailing tool's exports.
EXPORT_COLUMN_ALIASES = {
    "newsletters": {
        "sent": "dispatched",
        "opens": "opened",
        "unsubscribers": "unsubscribes",
    }
}


def drop_unnamed_columns(lines: DataFrame) -> DataFrame:
    """Drop spreadsheet columns with a blank header, even if they contain data."""
    # Spark names an empty header `_c<index>` and appends the index to duplicate headers.
    return lines.drop(
        *(
            name
            for i, name in enumerate(lines.columns)
            if re.fullmatch(f"_c{i}| +({i})?", name)
        )
    )


def drop_blank_records(lines: DataFrame) -> DataFrame:
    """Replace blank strings with null and drop rows in which every string column is null."""
    cleaned = {name: blank_to_null(col(quoted(name))) for name in text_columns(lines)}
    return lines.filter(coalesce(*cleaned.values(), lit(None)).isNotNull()).withColumns(
        cleaned
    )


def convert_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse string columns as the given types. Invalid values become null; missing columns are skipped."""
    return df.withColumns(
        {name: parse(name, types[name]) for name in text_columns(df) if name in types}
    )


def parse_date_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return convert_columns(df, dict.fromkeys(columns, DATE))


def coerce_numeric_columns(df: DataFrame) -> DataFrame:
    """Convert all-numeric string columns to numeric types. Codes with leading zeros remain strings."""
    profiles, _ = profile_columns(df)
    return convert_columns(
        df, {name: infer_column_type(profile) for name, profile in profiles.items()}
    )


def infer_column_type(profile: Row) -> DataType:
    """Infer the narrowest type that fits every value of a column from its `profile_cells` row."""
    if profile.is_date:
        return DATE
    if not profile.is_numeric:
        return TEXT
    if profile.not_whole == 0:
        return WHOLE
    return (
        MONEY if profile.places <= MONEY.scale and profile.beyond_money == 0 else REAL
    )


def widen_decimal_scale(stored_type: DataType, min_scale: int) -> DataType:
    """Widen a decimal or bigint type to fit `min_scale` decimal places, or return `REAL` if no decimal type fits."""
    int_digits, scale = (
        (19, MONEY.scale)
        if stored_type == WHOLE
        else (stored_type.precision - stored_type.scale, stored_type.scale)
    )
    scale = max(scale, min_scale)
    return (
        DecimalType(int_digits + scale, scale)
        if scale <= MAX_DECIMAL_PLACES and int_digits + scale <= 38
        else REAL
    )


def resolve_lossless_type(
    table: str, column: str, stored_type: DataType, profile: Row
) -> DataType:
    """Return the type a table column needs to store an export's values without rounding, given their profile.

    Monetary columns of known tables are never stored as integers, even if all existing values are integers.
    """
    declared_type = (
        SCHEMAS[table][column].dataType
        if column in getattr(SCHEMAS.get(table), "names", ())
        else stored_type
    )
    if stored_type == WHOLE and declared_type == REAL:
        return REAL
    is_amount = isinstance(stored_type, DecimalType) or (
        stored_type == WHOLE and declared_type == MONEY
    )
    return (
        widen_decimal_scale(stored_type, profile.places) if is_amount else stored_type
    )


def align_to_schema(
    df: DataFrame, schema: StructType, passthrough_cols: Iterable[str] = ()
) -> DataFrame:
    """Parse string records into `schema`. Missing columns are null; extras not in `passthrough_cols` are dropped."""
    input_cols = set(df.columns)
    typed_cols = (
        (
            parse(field.name, field.dataType)
            if field.name in input_cols
            else lit(None).cast(field.dataType)
        )
        for field in schema
    )
    return df.select(
        *(
            column.alias(name)
            for column, name in zip(typed_cols, schema.names, strict=True)
        ),
        *passthrough_cols,
    )


def conform_columns_sql(table: str, stored_schema: StructType) -> list[str]:
    """Build SQL expressions that rename and cast a raw table's columns to its declared schema.

    Imports store the exported values as is, so a single typo makes a count column a string. Missing
    declared columns are skipped, so only queries that reference them fail.
    """
    expressions = []
    for field in SCHEMAS[table]:
        source_col = (
            field.name
            if field.name in stored_schema.names
            else EXPORT_COLUMN_ALIASES.get(table, {}).get(field.name)
        )
        if source_col in stored_schema.names:
            converted = _convert_sql(
                quoted(source_col), stored_schema[source_col].dataType, field.dataType
            )
            expressions.append(f"{converted} AS {quoted(field.name)}")
    return expressions


def stage_newsletters(raw_newsletters: DataFrame) -> DataFrame:
    """Select the seven newsletter columns under their standard names, regardless of export format."""
    conformed = raw_newsletters.selectExpr(
        *conform_columns_sql("newsletters", raw_newsletters.schema)
    )
    return conformed.select(*SCHEMAS["newsletters"].names)


def _convert_sql(column: str, stored_type: DataType, declared_type: DataType) -> str:
    if stored_type == declared_type:
        return column
    if stored_type == DATE and declared_type == TEXT:
        return f"date_format({column}, 'dd-MM-yyyy')"
    if stored_type == TEXT:
        return parse_sql(
            column,
            (
                widen_decimal_scale(MONEY, MAX_DECIMAL_PLACES)
                if declared_type == MONEY
                else declared_type
            ),
        )
    if declared_type == MONEY and (
        stored_type == REAL or isinstance(stored_type, DecimalType)
    ):
        return column
    if declared_type == WHOLE:
        return f"CASE WHEN {column} % 1 = 0 THEN try_cast({column} AS BIGINT) END"
    return f"try_cast({column} AS {declared_type.simpleString()})"
