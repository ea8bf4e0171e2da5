"""Queries for newsletter performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import newsletters
from retail_marts.queries.shared_sql import percent_half_even, rounded
from retail_marts.sources.tables import read_table, read_tables


def newsletter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mailing's open, click, bounce and unsubscribe rates as percentages of emails sent."""
    return newsletters.newsletter_rates(read_table(spark, data_dir, "newsletters"))


NEWSLETTER_RATES_SQL = f"""
SELECT *, {percent_half_even("opens", "sent")} AS open_rate, {percent_half_even("clicks", "sent")} AS click_rate,
    {percent_half_even("bounces", "sent")} AS bounce_rate, {percent_half_even("unsubscribers", "sent")} AS unsubscribe_rate
FROM newsletters
"""


def newsletter_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-mailing metrics for the newsletter page's table, newest first."""
    return newsletters.newsletter_overview(read_table(spark, data_dir, "newsletters"))


NEWSLETTER_OVERVIEW_SQL = f"""
SELECT date, campaign, sent, opens, clicks, open_rate, click_rate, unsubscribers FROM ({NEWSLETTER_RATES_SQL})
"""


def newsletter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newsletter page KPIs: unweighted mean open and click rates, and total sends and clicks."""
    return newsletters.newsletter_summary(read_table(spark, data_dir, "newsletters"))


NEWSLETTER_SUMMARY_SQL = f"""
SELECT {rounded("sum(open_rate::DECIMAL(20, 1))", "count(open_rate)", 1, half_even=True)} AS mean_open_rate,
    {rounded("sum(click_rate::DECIMAL(20, 1))", "count(click_rate)", 1, half_even=True)} AS mean_click_rate,
    coalesce(sum(sent), 0)::BIGINT AS sent, coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM ({NEWSLETTER_RATES_SQL})
"""


def newsletter_best_worst(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` mailings by open rate."""
    return newsletters.newsletter_best_worst(
        read_table(spark, data_dir, "newsletters"), n
    )


NEWSLETTER_BEST_WORST_SQL = f"""
SELECT ranking, CAST(row_number() OVER (
        PARTITION BY ranking
        ORDER BY sign * open_rate NULLS LAST, date DESC NULLS LAST, campaign NULLS LAST, click_rate DESC NULLS LAST
    ) AS INT) AS position, campaign, open_rate, click_rate
FROM (SELECT *, unnest(['best', 'worst']) AS ranking, unnest([-1, 1]) AS sign FROM ({NEWSLETTER_RATES_SQL}))
QUALIFY position <= 5
"""


def newsletter_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deal revenue and buyer counts in the 7 days starting on each send date with the previous 7 days."""
    return newsletters.newsletter_revenue_lift(
        **read_tables(spark, data_dir, "newsletters", "deal_uses")
    )


NEWSLETTER_REVENUE_LIFT_SQL = """
WITH weeks AS (
    SELECT n.date,
        coalesce(sum(revenue) FILTER (u.date < n.date), 0) AS earlier,
        coalesce(sum(revenue) FILTER (u.date >= n.date), 0) AS later,
        count(DISTINCT customer_id) FILTER (u.date < n.date) AS buyers_before,
        count(DISTINCT customer_id) FILTER (u.date >= n.date) AS buyers_after
    FROM (SELECT DISTINCT date FROM newsletters) n LEFT JOIN deal_uses u ON u.date BETWEEN n.date - 7 AND n.date + 6
    GROUP BY n.date
)
SELECT DISTINCT date, campaign, earlier::DOUBLE AS revenue_before, later::DOUBLE AS revenue_after, buyers_before,
    buyers_after, CASE WHEN earlier > 0 THEN 100 * (later - earlier)::DOUBLE / earlier::DOUBLE END AS lift_pct
FROM newsletters JOIN weeks USING (date)
"""
