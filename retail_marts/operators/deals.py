"""Member deal usage and revenue reports. `deal_uses` has one row per use of a deal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    first,
    isnull,
    lag,
    percentile_approx,
    when,
)

from retail_marts.functions.columns import (
    as_doubles,
    month_start,
    not_null,
    sum_or_zero,
    sums,
)
from retail_marts.functions.display import change_direction, format_percent_change
from retail_marts.functions.frames import run_sql
from retail_marts.functions.ratios import (
    percent_change,
    rounded_ratio,
    rounded_ratio_sql,
)

# Uses without a code cannot be attributed to a deal. This predicate also filters out null codes.
HAS_CODE = "pricing_code <> ''"
USE_COUNT_COLUMN = "_uses"


def summarize_uses(
    deal_uses: DataFrame,
    *keys: Column | str,
    amounts: Sequence[str] = ("revenue", "discount"),
) -> DataFrame:
    """Pre-aggregate uses by `keys`. The result can replace `deal_uses` in reports that need no other columns.

    Supported by the deal performance, deal totals, monthly revenue, customer type and member profile reports.
    """
    return deal_uses.groupBy(*keys).agg(
        count("*").alias(USE_COUNT_COLUMN), *sums(*amounts)
    )


def count_uses_sql(deal_uses: DataFrame) -> str:
    """Return a SQL aggregate that counts uses in either raw rows or `summarize_uses` output."""
    return (
        f"sum({USE_COUNT_COLUMN})"
        if USE_COUNT_COLUMN in deal_uses.columns
        else "count(*)"
    )


def deal_performance_sql(deal_uses: str, uses: str = "count(*)") -> str:
    """Build the `deal_performance` query over a named relation, so that it can also define a view."""
    return f"""
        SELECT pricing_code, category, uses,
            CAST(revenue AS DOUBLE) AS revenue,
            CAST(abs(discount) AS DOUBLE) AS discount,
            {rounded_ratio_sql("revenue", "uses", 2)} AS revenue_per_use
        FROM (
            SELECT pricing_code, category, {uses} AS uses, sum(revenue) AS revenue, sum(discount) AS discount
            FROM {deal_uses} WHERE {HAS_CODE} GROUP BY pricing_code, category
        )
    """


def deal_performance(deal_uses: DataFrame) -> DataFrame:
    """Aggregate uses, revenue and discount per deal and category. Discount is the absolute value of the net sum."""
    return run_sql(
        deal_performance_sql("{deal_uses}", count_uses_sql(deal_uses)),
        deal_uses=deal_uses,
    )


def deal_performance_signed(deal_uses: DataFrame) -> DataFrame:
    """Like `deal_performance`, but the discount keeps its sign and null amounts count as zero."""
    return (
        deal_uses.filter(HAS_CODE)
        .groupBy("pricing_code", "category")
        .agg(
            count("*").alias("uses"),
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("discount").alias("discount"),
        )
        .withColumns(
            {
                "revenue_per_use": rounded_ratio("revenue", "uses", 2),
                **as_doubles("revenue", "discount"),
            }
        )
    )


def deal_totals(deal_uses: DataFrame) -> DataFrame:
    """Return `deal_performance` totals as a single row. Discounts are absolute per deal, so they never cancel out."""
    return (
        deal_uses.filter(HAS_CODE)
        .groupBy("pricing_code", "category")
        .agg(
            expr(count_uses_sql(deal_uses)).alias("uses"), *sums("revenue", "discount")
        )
        .agg(
            sum_or_zero("uses").alias("uses"),
            *sums("revenue"),
            F.sum(F.abs("discount")).alias("discount"),
        )
        .withColumns(as_doubles("revenue", "discount"))
    )


def revenue_kpis(deal_uses: DataFrame) -> DataFrame:
    """Return total revenue as a single row, including uses without a code."""
    # Aggregate by month first so that a report that also shows `revenue_trend` scans the revenue only once.
    return _revenue_per_month(deal_uses).agg(
        F.sum("revenue").cast("double").alias("revenue")
    )


def customer_kpis(deal_uses: DataFrame) -> DataFrame:
    """Return the number of distinct customers who used a deal as a single row."""
    return deal_uses.agg(count_distinct("customer_id").alias("customers"))


def revenue_monthly(deal_uses: DataFrame) -> DataFrame:
    """Compute monthly revenue and its change from the previous month with data. Undated uses get a null month."""
    return (
        _revenue_per_month(deal_uses)
        .withColumn("previous", lag("revenue").over(_month_window()))
        .select(
            "month",
            col("revenue").cast("double"),
            percent_change("revenue", "previous").alias("change_pct"),
        )
    )


def revenue_trend(deal_uses: DataFrame) -> DataFrame:
    """Return the latest month-over-month change with display labels. A single month is compared with itself."""
    return (
        _revenue_per_month(deal_uses)
        .withColumn(
            "previous", first("revenue").over(_month_window().rowsBetween(-1, 0))
        )
        .orderBy(desc("month"))
        .limit(1)
        .filter(not_null("month"))
        .select(
            "month",
            col("revenue").cast("double"),
            percent_change("revenue", "previous").alias("change_pct"),
        )
        .withColumns(
            {
                "direction": change_direction(col("change_pct")),
                "label": format_percent_change(col("change_pct")),
            }
        )
    )


def monthly_totals(deal_uses: DataFrame) -> DataFrame:
    """Aggregate uses, distinct customers and revenue per month. Each month can be rebuilt independently."""
    return deal_uses.groupBy(month_start("date")).agg(
        count("*").alias("uses"),
        count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def basket_revenue_monthly(deal_uses: DataFrame) -> DataFrame:
    """Measure how much monthly revenue is overstated because a basket's total is repeated on each of its deals.

    Uses with the same customer, date and revenue are deduplicated into one basket. Anonymous uses cannot be
    matched, so each counts as a separate basket.
    """
    is_anonymous = isnull("customer_id")
    return (
        deal_uses.filter(not_null("date", "revenue"))
        .groupBy("customer_id", "date", "revenue")
        .agg(count("*").alias("uses"))
        .withColumn("baskets", when(is_anonymous, col("uses")).otherwise(1))
        .groupBy(month_start("date"))
        .agg(
            *sums("uses", "baskets"),
            count_if(~is_anonymous & (col("uses") > 1)).alias("multi_row_baskets"),
            F.sum(col("revenue") * col("uses")).alias("reported_revenue"),
            F.sum(col("revenue") * col("baskets")).alias("basket_revenue"),
        )
        .withColumn("overstated", col("reported_revenue") - col("basket_revenue"))
        .withColumns(as_doubles("reported_revenue", "basket_revenue", "overstated"))
    )


def revenue_percentiles(
    deal_uses: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of purchase amounts per category and month.

    Mergeable quantile sketches avoid a full sort of each group. Each estimate is an observed amount
    whose rank is off by at most `relative_error` times the group size.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        col("revenue").cast("double"),
        list(quantiles.values()),
        round(1 / relative_error),
    )
    return (
        deal_uses.filter(not_null("revenue"))
        .groupBy("category", month_start("date"))
        .agg(count("*").alias("uses"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def revenue_by_segment_sql(till_sales: str, customer_segments: str) -> str:
    """Build the `revenue_by_segment` query over named relations, so that it can also define a view."""
    return f"""
        SELECT segment, CAST(sum(revenue * coalesce(listings, 1)) AS DOUBLE) AS total_revenue
        FROM (SELECT customer_id, sum(revenue) AS revenue FROM {till_sales} GROUP BY customer_id)
        LEFT JOIN (
            SELECT customer_id, segment, count(*) AS listings FROM {customer_segments} GROUP BY customer_id, segment
        ) USING (customer_id)
        GROUP BY segment
    """


def revenue_by_segment(
    till_sales: DataFrame, customer_segments: DataFrame
) -> DataFrame:
    """Sum till revenue per customer segment. Sales to unmatched customers fall under the null segment.

    A customer listed twice is counted twice. Both sides are pre-aggregated per customer, so the skewed
    house card key is a single row in the join and duplicate listings become a multiplier.
    """
    query = revenue_by_segment_sql("{till_sales}", "{customer_segments}")
    return run_sql(query, till_sales=till_sales, customer_segments=customer_segments)


def _revenue_per_month(deal_uses: DataFrame) -> DataFrame:
    return deal_uses.groupBy(month_start("date")).agg(*sums("revenue"))


def _month_window() -> WindowSpec:
    return Window.partitionBy(isnull("month")).orderBy("month")
