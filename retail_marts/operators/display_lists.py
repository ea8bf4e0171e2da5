"""Sort order of the dashboard's lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    monotonically_increasing_id,
)

from retail_marts.functions.ranking import number_rows
from retail_marts.sources.paths import SharedPath

# Sort keys per list; a leading minus means descending. Nulls always sort last.
DISPLAY_ORDER = {
    "deal_performance": ("-revenue", "pricing_code", "category"),
    "deal_performance_signed": ("-revenue", "pricing_code", "category"),
    "revenue_by_segment": ("-revenue", "segment"),
    "coupon_performance": ("-revenue", "coupon_code", "campaign"),
    "coupon_scorecard": ("coupon_code",),
    "coupons": ("coupon_code", "date", "campaign", "revenue"),
    "members_by_city": ("-members", "city"),
    "newsletters": ("-date", "campaign", "sent"),
    "staged_newsletters": ("-date", "campaign", "sent"),
    "newsletter_rates": ("-date", "campaign"),
    "social_by_platform": ("-views", "platform"),
    "post_type_performance": ("-views", "post_type"),
    "follower_counts": ("date", "seq"),
    "follower_snapshots": ("date", "seq"),
    "follower_range": ("-peak_followers", "platform"),
}
# Any other list is sorted by whichever of these columns it contains.
DEFAULT_SORT_KEYS = ("stage", "list_name", "position", "step", "month", "date")


def sort_for_display(list_name: str, df: DataFrame) -> DataFrame:
    """Sort a list for display. A limit on the result runs as a top-k and avoids a full sort."""
    keys = _get_sort_keys(list_name, df)
    sort_exprs = [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in keys
    ]
    return df.orderBy(*sort_exprs) if sort_exprs else df


def with_positions(list_name: str, df: DataFrame, scratch: SharedPath) -> DataFrame:
    """Prepend a `position` column. Rows are materialized with a unique tiebreaker so that ties cannot cause skew."""
    dtypes, sort_exprs = dict(df.dtypes), []
    for key in _get_sort_keys(list_name, df):
        column = key.removeprefix("-")
        sort_exprs += [
            f"{column} IS NULL",
            (
                f"-unix_date({column})"
                if key != column and dtypes[column] == "date"
                else key
            ),
        ]
    materialized = scratch.hold(df.withColumn("_tie", monotonically_increasing_id()))
    return number_rows(materialized, ", ".join([*sort_exprs, "_tie"])).select(
        "position", *df.columns
    )


def _get_sort_keys(list_name: str, df: DataFrame) -> Sequence[str]:
    keys = (
        DEFAULT_SORT_KEYS
        if "position" in df.columns
        else DISPLAY_ORDER.get(list_name, DEFAULT_SORT_KEYS)
    )
    return [key for key in keys if key.removeprefix("-") in df.columns]
