"""Dutch number formatting for the dashboard: a dot as thousands separator and a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, concat, lit, translate, when

# Placeholder for a metric with no value; Dutch for "not applicable".
NOT_APPLICABLE = "n.v.t."


def _format_dutch_number(number: Column, decimals: int, pattern: str) -> Column:
    # Rounding first keeps a small negative number from showing as "-0".
    us_formatted = call_function(
        "format_number", bround(number, decimals), lit(pattern)
    )
    return translate(us_formatted, ",.", ".,")


def count_text(number: Column) -> Column:
    """Format a count, e.g. 1234 as '1.234'."""
    return _format_dutch_number(number, 0, "#,##0")


def euro_text(amount: Column) -> Column:
    """Format an amount in whole euros, e.g. 1234.56 as '€ 1.235'."""
    return concat(lit("€ "), count_text(amount))


def percent_text(percentage: Column) -> Column:
    """Format a percentage, e.g. 23.5 as '23,5%' and 23.0 as '23%'."""
    return concat(_format_dutch_number(percentage, 1, "#,##0.#"), lit("%"))


def format_percent_change(change: Column) -> Column:
    """Format a percentage with an explicit sign; zero becomes '+0%'."""
    return concat(when(change >= 0, "+").otherwise(""), percent_text(change))


def change_direction(change: Column) -> Column:
    return when(change >= 0, "up").when(change < 0, "down")
