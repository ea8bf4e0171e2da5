"""Queries for member deals, revenue and home page KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import affinity, deals, home
from retail_marts.queries.shared_sql import (
    change_label,
    trend_direction,
    month,
    percent_half_even,
    percent_label,
    rounded,
)
from retail_marts.sources.tables import read_table, read_tables


def deal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal uses, revenue and discount by pricing code and category."""
    return deals.deal_performance(read_table(spark, data_dir, "deal_uses"))


DEAL_PERFORMANCE_SQL = f"""
SELECT pricing_code, category, count(*) AS uses, sum(revenue)::DOUBLE AS revenue,
    abs(sum(discount))::DOUBLE AS discount, {rounded("sum(revenue)", "count(*)", 2)} AS revenue_per_use
FROM deal_uses WHERE pricing_code <> '' GROUP BY pricing_code, category
"""


def deal_performance_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deal performance for accounting, keeping discounts negative and treating null amounts as zero."""
    return deals.deal_performance_signed(read_table(spark, data_dir, "deal_uses"))


DEAL_PERFORMANCE_SIGNED_SQL = f"""
SELECT pricing_code, category, count(*) AS uses, sum(coalesce(revenue, 0))::DOUBLE AS revenue,
    sum(coalesce(discount, 0))::DOUBLE AS discount,
    {rounded("sum(coalesce(revenue, 0))", "count(*)", 2)} AS revenue_per_use
FROM deal_uses WHERE pricing_code <> '' GROUP BY pricing_code, category
"""


def deal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total uses, revenue and discount across all deals for the deal page's KPI cards."""
    return deals.deal_totals(read_table(spark, data_dir, "deal_uses"))


DEAL_TOTALS_SQL = f"""
SELECT coalesce(sum(uses), 0)::BIGINT AS uses, sum(revenue::DECIMAL(28, 2))::DOUBLE AS revenue,
    sum(discount::DECIMAL(28, 2))::DOUBLE AS discount
FROM ({DEAL_PERFORMANCE_SQL})
"""


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and its month-over-month change."""
    return deals.revenue_monthly(read_table(spark, data_dir, "deal_uses"))


REVENUE_MONTHLY_SQL = f"""
WITH months AS (SELECT {month("date")} AS month, sum(revenue) AS total FROM deal_uses GROUP BY 1),
paired AS (
    SELECT *, (SELECT total FROM months earlier WHERE earlier.month < months.month ORDER BY month DESC LIMIT 1) AS base
    FROM months
)
SELECT month, total::DOUBLE AS revenue, {percent_half_even("total - base", "base")} AS change_pct FROM paired
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's revenue change as a percentage, direction and label for the trend badge."""
    return deals.revenue_trend(read_table(spark, data_dir, "deal_uses"))


REVENUE_TREND_SQL = f"""
WITH latest AS (
    SELECT month, revenue, if(count(*) OVER () = 1 AND revenue <> 0, 0, change_pct) AS change_pct
    FROM ({REVENUE_MONTHLY_SQL}) WHERE month IS NOT NULL ORDER BY month DESC LIMIT 1
)
SELECT *, {trend_direction("change_pct")} AS direction, {change_label("change_pct")} AS label FROM latest
"""


def home_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four home page KPIs, formatted for display."""
    return home.home_kpi_report(
        **read_tables(spark, data_dir, "deal_uses", "newsletters", "appointments")
    )


HOME_KPI_REPORT_SQL = f"""
WITH cards AS (
    SELECT 'revenue' AS metric, sum(revenue)::DOUBLE AS value FROM deal_uses
    UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM deal_uses
    UNION ALL SELECT 'open_rate', {percent_half_even("sum(opens)", "sum(sent)")} FROM newsletters
    UNION ALL SELECT 'appointments', count(*) FROM appointments
),
grouped AS (
    SELECT *, replace(format('{{:,}}', {rounded("value", "1", 0, half_even=True)}::BIGINT), ',', '.') AS whole
    FROM cards
)
SELECT metric, value,
    coalesce(
        CASE metric WHEN 'revenue' THEN '€ ' || whole WHEN 'open_rate' THEN {percent_label("value")} ELSE whole END,
        'n.v.t.'
    ) AS display,
    CASE metric WHEN 'revenue' THEN (SELECT label FROM ({REVENUE_TREND_SQL})) END AS trend
FROM grouped
"""


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum point-of-sale revenue by customer segment, including sales with no matching segment."""
    return deals.revenue_by_segment(
        **read_tables(spark, data_dir, "till_sales", "customer_segments")
    )


REVENUE_BY_SEGMENT_SQL = """
SELECT segment, sum(revenue)::DOUBLE AS total_revenue
FROM till_sales LEFT JOIN customer_segments USING (customer_id) GROUP BY segment
"""


def basket_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue summed over all deal uses with revenue deduplicated by basket."""
    return deals.basket_revenue_monthly(read_table(spark, data_dir, "deal_uses"))


BASKET_REVENUE_MONTHLY_SQL = f"""
WITH numbered AS (
    SELECT date, revenue, if(customer_id IS NULL, 1, row_number() OVER (PARTITION BY customer_id, date, revenue)) AS nth
    FROM deal_uses WHERE date IS NOT NULL AND revenue IS NOT NULL
)
SELECT {month("date")} AS month, count(*) AS uses, count(*) FILTER (nth = 1) AS baskets,
    count(*) FILTER (nth = 2) AS multi_row_baskets, sum(revenue)::DOUBLE AS reported_revenue,
    sum(if(nth = 1, revenue, 0))::DOUBLE AS basket_revenue, sum(if(nth > 1, revenue, 0))::DOUBLE AS overstated
FROM numbered GROUP BY 1
"""


def deal_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of deals with customers in common."""
    return affinity.deal_affinity(read_table(spark, data_dir, "deal_uses"))


DEAL_AFFINITY_SQL = """
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY pricing_code) AS customers
    FROM (SELECT DISTINCT customer_id, pricing_code FROM deal_uses WHERE customer_id IS NOT NULL AND pricing_code <> '')
)
SELECT a.pricing_code AS code_a, b.pricing_code AS code_b, count(*) AS customers_both,
    a.customers AS customers_a, b.customers AS customers_b,
    count(*) * (SELECT count(DISTINCT customer_id) FROM used) / (a.customers * b.customers) AS lift
FROM used a JOIN used b ON a.customer_id = b.customer_id AND a.pricing_code < b.pricing_code
GROUP BY a.pricing_code, b.pricing_code, a.customers, b.customers
"""


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of purchase revenue by category and month."""
    return deals.revenue_percentiles(read_table(spark, data_dir, "deal_uses"))
