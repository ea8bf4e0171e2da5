"""Strict parsers for string values in spreadsheet exports. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, trim, when
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from retail_marts.functions.columns import quoted

# Accepted date and number formats after trimming. Year 0 is not a valid calendar year.
DMY_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(?:[.,][0-9]*)?\z"


def parse_sql(text: str, data_type: DataType) -> str:
    """Build SQL that parses a string expression as a date, an integer or a decimal with a comma or point."""
    trimmed = f"trim({text})"
    target_type = data_type.simpleString()
    if isinstance(data_type, DateType):
        pattern = DMY_DATE_PATTERN
        parsed = f"try_to_date({trimmed}, 'd-M-yyyy')"
    elif isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
        parsed = f"try_cast({trimmed} AS {target_type})"
    elif isinstance(data_type, FractionalType):
        pattern = DECIMAL_PATTERN
        parsed = f"try_cast(replace({trimmed}, ',', '.') AS {target_type})"
    else:
        return f"try_cast({text} AS {target_type})"
    return f"CASE WHEN {trimmed} RLIKE r'{pattern}' THEN {parsed} END"


def parse(col_name: str, data_type: DataType) -> Column:
    """Parse the string column `col_name` as `data_type`."""
    return expr(parse_sql(quoted(col_name), data_type))


def parse_date(col_name: str) -> Column:
    return parse(col_name, DateType())


def strip_zero_fraction(text: Column | str) -> Column:
    """Strip an all-zero fraction ('12,0' to '12'), which spreadsheets may add when treating an id as a number."""
    return regexp_replace(text, r"^( *-?[0-9]+)[.,]0* *\z", "$1")


def is_filled(text: Column) -> Column:
    """Return false for null, empty and all-space strings."""
    return coalesce(trim(text) != "", lit(False))


def blank_to_null(text: Column) -> Column:
    return when(trim(text) != "", text)
