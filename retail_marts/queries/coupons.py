"""Queries on coupons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import coupons
from retail_marts.queries.shared_sql import as_date, month, rounded
from retail_marts.sources.tables import read_table

_TOTALS = f"""
    sum(sent)::BIGINT AS sent, sum(redeemed)::BIGINT AS redeemed, sum(expired)::BIGINT AS expired,
    sum(outstanding)::BIGINT AS outstanding, {rounded("100 * sum(redeemed)", "sum(sent)", 1)} AS redemption_pct,
    sum(discount)::DOUBLE AS discount, sum(revenue)::DOUBLE AS revenue
"""


def coupon_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by status, redemption rate, total discount and revenue across all coupons sent."""
    return coupons.coupon_kpis(read_table(spark, data_dir, "coupons"))


COUPON_KPIS_SQL = f"SELECT {_TOTALS} FROM coupons"


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupon totals by code and campaign."""
    return coupons.coupon_performance(read_table(spark, data_dir, "coupons"))


COUPON_PERFORMANCE_SQL = f"SELECT coupon_code, campaign, {_TOTALS} FROM coupons GROUP BY coupon_code, campaign"


def coupon_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coupon redemptions and revenue per month."""
    return coupons.coupon_monthly(read_table(spark, data_dir, "coupons"))


COUPON_MONTHLY_SQL = f"""
SELECT {month(as_date("date"))} AS month, sum(redeemed)::BIGINT AS redeemed, sum(revenue)::DOUBLE AS revenue
FROM coupons GROUP BY 1
"""


def coupon_scorecard(
    spark: SparkSession, data_dir: str, code: str | None = None
) -> DataFrame:
    """Return the coupon page's KPIs per code, optionally filtered to a single `code`."""
    return coupons.coupon_scorecard(read_table(spark, data_dir, "coupons"), code)


COUPON_SCORECARD_SQL = """
WITH codes AS (
    SELECT coupon_code, coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(redeemed), 0)::BIGINT AS redeemed,
        coalesce(sum(sent), 0)::BIGINT AS sent, coalesce(sum(outstanding), 0)::BIGINT AS outstanding,
        coalesce(sum(discount), 0)::DOUBLE AS discount
    FROM coupons WHERE coupon_code IS NOT NULL GROUP BY coupon_code
)
SELECT * EXCLUDE (discount),
    CASE WHEN sent > 0 THEN 100 * redeemed / sent END AS redemption_pct,
    CASE WHEN sent > 0 THEN 100 * outstanding / sent END AS outstanding_pct,
    CASE WHEN redeemed > 0 THEN revenue / redeemed END AS revenue_per_redemption,
    CASE WHEN redeemed > 0 THEN abs(discount) / redeemed END AS discount_per_redemption
FROM codes
"""


def coupon_daily(
    spark: SparkSession, data_dir: str, code: str = "HELLO-05"
) -> DataFrame:
    """Return the daily redemption and revenue rows for one coupon code's charts."""
    return coupons.coupon_daily(read_table(spark, data_dir, "coupons"), code)


COUPON_DAILY_SQL = f"""
SELECT {as_date("date")} AS date, redeemed, revenue::DOUBLE AS revenue FROM coupons WHERE coupon_code = 'HELLO-05'
"""


def coupon_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null codes for the coupon page's dropdown."""
    return coupons.coupon_codes(read_table(spark, data_dir, "coupons"))


COUPON_CODES_SQL = (
    "SELECT DISTINCT coupon_code FROM coupons WHERE coupon_code IS NOT NULL"
)
