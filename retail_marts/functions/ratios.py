"""Ratios, percentages and percent changes. Operands are SQL expressions, and division by zero returns null.

Rounding uses the exact quotient of counts or amounts. Dividing in floating point first would let
representation error push ties such as 1.005 in either direction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio_sql(
    numerator: str,
    denominator: str,
    decimals: int,
    *,
    scale: int = 1,
    half_even: bool = False,
) -> str:
    """Build SQL for `scale * numerator / denominator` as a double, rounding ties away from zero or to even."""
    doubled = f"CAST({numerator} AS DECIMAL(30, 10)) * {2 * scale * 10**decimals}"
    divisor = f"CAST(nullif({denominator}, 0) AS DECIMAL(30, 10))"
    # Truncated to a multiple of 0.5, the quotient ends in .5 if it is a tie (no remainder) or past the midpoint.
    truncated = f"({doubled} DIV {divisor}) / 2"
    rounded = f"round({truncated})"
    if half_even:
        rounded = f"if({doubled} % {divisor} = 0, bround({truncated}), {rounded})"
    return f"({rounded} / {10**decimals})"


def row_rate_sql(
    numerator: str, denominator: str, decimals: int, *, half_even: bool = False
) -> str:
    """Build SQL for a rounded percentage of two counts, cheap enough to compute for every row of a table.

    Scaling before the single division keeps rounding exact for a `numerator` of up to 100 billion: ties
    are exactly representable as doubles, and no other quotient is close enough to be rounded to a tie.
    """
    scaled = f"({numerator}) * {100 * 10**decimals}D / nullif({denominator}, 0)"
    rounded = (
        f"rint({scaled})"
        if half_even
        else f"signum({scaled}) * floor(abs({scaled}) + 0.5D)"
    )
    # Adding zero turns -0.0 into 0.0.
    return f"({rounded} / {10**decimals} + 0D)"


def rounded_ratio(
    numerator: str, denominator: str, decimals: int, *, half_even: bool = False
) -> Column:
    return expr(
        rounded_ratio_sql(numerator, denominator, decimals, half_even=half_even)
    )


def rounded_percent(
    numerator: str, denominator: str, decimals: int, *, half_even: bool = False
) -> Column:
    return expr(
        rounded_ratio_sql(
            numerator, denominator, decimals, scale=100, half_even=half_even
        )
    )


def percent_change(new: str, old: str, base: str | None = None) -> Column:
    """Return `new - old` as a percentage of `base` (default `old`), rounded half-even to one decimal place."""
    return rounded_percent(f"({new}) - ({old})", base or old, 1, half_even=True)


def ratio(numerator: str, denominator: str) -> Column:
    return expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def percent(numerator: str, denominator: str) -> Column:
    return ratio(f"100D * ({numerator})", denominator)
