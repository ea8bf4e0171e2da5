"""Coupon campaign reports. `coupons` has one row of counts per code, campaign and day; `date` is a string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from retail_marts.functions.columns import (
    as_doubles,
    month_start,
    not_null,
    sum_or_zero,
    sums,
)
from retail_marts.functions.parsing import parse_date
from retail_marts.functions.ratios import percent, ratio, rounded_percent

COUNT_COLUMNS = ("sent", "redeemed", "expired", "outstanding")
AMOUNT_COLUMNS = ("discount", "revenue")


def coupon_kpis(coupons: DataFrame) -> DataFrame:
    """Return the overall coupon totals and redemption rate as a single row."""
    return _aggregate_totals(coupons)


def coupon_performance(coupons: DataFrame) -> DataFrame:
    """Compute the `coupon_kpis` metrics per code and campaign."""
    return _aggregate_totals(coupons, "coupon_code", "campaign")


def coupon_monthly(coupons: DataFrame) -> DataFrame:
    """Sum redemptions and revenue per month. Rows without a valid date are grouped under a null month."""
    # Pre-aggregate by the raw date string to parse a few thousand values instead of every row.
    totals_by_raw_date = coupons.groupBy("date").agg(*sums("redeemed", "revenue"))
    return (
        _with_parsed_dates(totals_by_raw_date)
        .groupBy(month_start("date"))
        .agg(*sums("redeemed", "revenue"))
        .withColumns(as_doubles("revenue"))
    )


def coupon_scorecard(coupons: DataFrame, code: str | None = None) -> DataFrame:
    """Compute totals and unrounded ratios for one or all codes. Ratios are null unless the denominator is positive.

    Older tables have no discount column; their discount per redemption is null.
    """
    discount = (
        sum_or_zero("discount")
        if "discount" in coupons.columns
        else lit(None).cast("double")
    )
    any_sent = col("sent") > 0
    any_redeemed = col("redeemed") > 0
    return (
        coupons.filter(
            not_null("coupon_code") if code is None else col("coupon_code") == code
        )
        .groupBy("coupon_code")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("revenue", "redeemed", "sent", "outstanding")
            ),
            discount.alias("discount"),
        )
        .withColumns(
            {
                "redemption_pct": when(any_sent, percent("redeemed", "sent")),
                "outstanding_pct": when(any_sent, percent("outstanding", "sent")),
                "revenue_per_redemption": when(
                    any_redeemed, ratio("revenue", "redeemed")
                ),
                "discount_per_redemption": when(
                    any_redeemed, ratio("abs(discount)", "redeemed")
                ),
                **as_doubles("revenue"),
            }
        )
        .drop("discount")
    )


def coupon_daily(coupons: DataFrame, code: str) -> DataFrame:
    """Return the date, redemptions and revenue of each row for `code`, without aggregating."""
    filtered = _with_parsed_dates(coupons.filter(col("coupon_code") == code))
    return filtered.select("date", "redeemed", col("revenue").cast("double"))


def coupon_codes(coupons: DataFrame) -> DataFrame:
    """Return the sorted, distinct coupon codes available for drill-down."""
    return (
        coupons.select("coupon_code")
        .filter(not_null("coupon_code"))
        .distinct()
        .orderBy("coupon_code")
    )


def _aggregate_totals(coupons: DataFrame, *keys: str) -> DataFrame:
    return (
        coupons.groupBy(*keys)
        .agg(*sums(*COUNT_COLUMNS, *AMOUNT_COLUMNS))
        .select(
            *keys,
            *COUNT_COLUMNS,
            rounded_percent("redeemed", "sent", 1).alias("redemption_pct"),
            *AMOUNT_COLUMNS,
        )
        .withColumns(as_doubles(*AMOUNT_COLUMNS))
    )


def _with_parsed_dates(coupons: DataFrame) -> DataFrame:
    is_string = dict(coupons.dtypes)["date"] == "string"
    return coupons.withColumn("date", parse_date("date")) if is_string else coupons
