"""Daily metrics across all channels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, greatest, lit

from retail_marts.functions.columns import as_doubles, sum_or_zero, sums
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.parsing import parse_date
from retail_marts.operators.followers import follower_changes
from retail_marts.operators.sessions import is_event
from retail_marts.periods import Period

SOURCE_TABLES = (
    *("deal_uses", "coupons", "members", "newsletters"),
    *("posts", "follower_counts", "appointments", "web_events"),
)
METRIC_COLUMNS = (
    *("deal_revenue", "buyers", "coupon_revenue", "signups", "mails_sent"),
    *("post_views", "bookings", "web_users", "web_purchases", "followers"),
)


def channel_daily(tables: Mapping[str, DataFrame], period: Period) -> DataFrame:
    """Compute `METRIC_COLUMNS` from the raw tables for every day of `period`, filling missing values with 0.

    Each table is aggregated by day before the union. `followers` is the sum of each account's latest
    count as of that day, regardless of age, computed as a running total of the daily changes.
    """

    def aggregate_daily(df: DataFrame, **metrics: Column) -> DataFrame:
        grouped = df.filter(col("date").between(period.start, period.end)).groupBy(
            "date"
        )
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    events = tables["web_events"].withColumn("date", col("ts").cast("date"))
    coupons = (
        tables["coupons"]
        .groupBy("date")
        .agg(*sums("revenue"))
        .withColumn("date", parse_date("date"))
    )
    changes = follower_changes(tables["follower_counts"]).withColumn(
        "date", greatest("date", lit(period.start))
    )
    date_spine = events.sparkSession.range(period.days).select(
        date_add(lit(period.start), col("id").cast("int"))
    )
    return (
        union_by_name(
            date_spine.toDF("date"),
            aggregate_daily(
                tables["deal_uses"],
                deal_revenue=F.sum("revenue"),
                buyers=count_distinct("customer_id"),
            ),
            aggregate_daily(coupons, coupon_revenue=F.sum("revenue")),
            aggregate_daily(
                tables["members"].selectExpr("signup_date AS date"), signups=count("*")
            ),
            aggregate_daily(tables["newsletters"], mails_sent=F.sum("sent")),
            aggregate_daily(tables["posts"], post_views=F.sum("views")),
            aggregate_daily(tables["appointments"], bookings=count("*")),
            aggregate_daily(events, web_users=count_distinct("user_id")),
            aggregate_daily(
                events.filter(is_event("purchase")),
                web_purchases=count_distinct("event_id"),
            ),
            aggregate_daily(changes, followers=F.sum("change")),
        )
        .groupBy("date")
        .agg(*(sum_or_zero(name).alias(name) for name in METRIC_COLUMNS))
        .withColumn("followers", F.sum("followers").over(Window.orderBy("date")))
        .withColumns(as_doubles("deal_revenue", "coupon_revenue"))
    )
