"""Data profiling for the string columns of an export, using a full scan rather than a sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    instr,
    length,
    lit,
    posexplode,
    replace,
    rint,
    trim,
    when,
)

from retail_marts.functions.columns import quoted
from retail_marts.functions.parsing import DECIMAL_PATTERN, parse_date
from retail_marts.operators.digests import (
    Digests,
    combine_split_digests,
    record_hash_struct,
    aggregate_split_hashes,
)
from retail_marts.sources.tables import MONEY


def text_columns(records: DataFrame) -> list[str]:
    return [name for name, data_type in records.dtypes if data_type == "string"]


def profile_cells(
    cells: DataFrame, *group_keys: str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate unpivoted cells (a string `value` and its column's `is_date` flag) into one profile row per column.

    - `cells` is the total count and `filled` is the non-blank count.
    - `leading_zero`, `not_numeric` and `not_whole` count values that rule out a numeric or integer
      type. A column `is_numeric` if it has values and the first two counts are zero. In that case,
      `total` is their sum, `places` is their maximum scale and `beyond_money` counts those that overflow `MONEY`.
    - For date columns, `bad_dates` counts values that do not parse as day-month-year, and
      `first_date` and `last_date` give the range of the valid dates.

    Any `extra` aggregates are appended. Spark prunes the statistics that the caller does not select.
    """
    value = col("value")
    decimal_text = col("plain")
    number = col("number")
    # The range check rejects most text on its first character and is much cheaper than the regex.
    is_decimal = value.between("-", ":") & value.rlike(DECIMAL_PATTERN)
    has_leading_zero = (value >= "00") & (value < "0:")
    has_point = decimal_text.contains(".")
    non_blank_count = count_if(value != "")
    is_numeric = (col("filled") > 0) & (col("leading_zero") + col("not_numeric") == 0)
    # The exact sum has no more decimal places than its inputs, so rounding to that scale removes floating-point error.
    scale_factor = F.pow(10, "places")
    total = when(
        col("places") <= 9, rint(col("total") * scale_factor) / scale_factor + 0.0
    ).otherwise(col("total"))
    return (
        cells.withColumn("value", trim(value))
        .withColumn("plain", when(is_decimal, replace(value, lit(","), lit("."))))
        .withColumns(
            {
                "number": decimal_text.cast("double"),
                "day": when(col("is_date"), parse_date("value")),
            }
        )
        .groupBy(*group_keys, "is_date")
        .agg(
            count("*").alias("cells"),
            non_blank_count.alias("filled"),
            count_if(has_leading_zero).alias("leading_zero"),
            (non_blank_count - count(decimal_text)).alias("not_numeric"),
            (
                non_blank_count - count(when(~has_point, decimal_text.try_cast("long")))
            ).alias("not_whole"),
            F.sum(number).alias("total"),
            count_if(F.abs(number) >= 10 ** (MONEY.precision - MONEY.scale)).alias(
                "beyond_money"
            ),
            F.max(
                when(
                    has_point, length(decimal_text) - instr(decimal_text, ".")
                ).otherwise(0)
            ).alias("places"),
            (non_blank_count - count("day")).alias("bad_dates"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            *extra,
        )
        .withColumns({"is_numeric": is_numeric, "total": when(is_numeric, total)})
    )


def profile_columns(
    records: DataFrame, date_columns: Sequence[str] = ()
) -> tuple[dict[str, Row], Digests]:
    """Compute each string column's `profile_cells` row and the export's record digests in a single pass.

    An extra cell is appended to each record to hold its hash. These hashes are summed per file split to
    build the digests. Profiles are returned in header order; an empty input yields none.
    """
    names = text_columns(records)
    position = col("position")
    is_date = position.isin(
        [index for index, name in enumerate(names) if name in date_columns]
    )
    cells = (
        records.select(
            array(*map(quoted, names), lit("")), record_hash_struct(records, names)
        )
        .toDF("values", "record")
        .select("record", posexplode("values").alias("position", "value"))
        .withColumns(
            {"is_date": is_date, "record": when(position == len(names), col("record"))}
        )
        .withColumn("split", col("record.split"))
    )
    rows = (
        profile_cells(
            cells,
            "position",
            "split",
            extra=[aggregate_split_hashes("record").alias("sums")],
        )
        .drop("total")
        .collect()
    )
    rows.sort(key=lambda row: (row.position, row.split))
    profiles = {names[row.position]: row for row in rows if row.split is None}
    return profiles, combine_split_digests(
        row.sums for row in rows if row.split is not None
    )
