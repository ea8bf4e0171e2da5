"""Conversion of in-store and online customer contacts into deal purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from retail_marts.functions.columns import not_null, sum_or_zero, sums
from retail_marts.functions.ratios import percent, ratio
from retail_marts.operators.appointments import is_cancelled


def appointment_followup(
    appointments: DataFrame, deal_uses: DataFrame, days: int = 30
) -> DataFrame:
    """Compute `purchase_followup` per service for non-cancelled `bookings`."""
    daily_bookings = (
        appointments.filter(
            not_null("customer_id", "date") & ~is_cancelled().eqNullSafe(True)
        )
        .groupBy("customer_id", "date", "service")
        .agg(count("*").alias("contacts"))
    )
    return purchase_followup(
        daily_bookings, deal_uses, "service", days
    ).withColumnRenamed("contacts", "bookings")


def web_followup(
    web_events: DataFrame, deal_uses: DataFrame, days: int = 7
) -> DataFrame:
    """Compute `purchase_followup` for logged-in customers' `visit_days`, by the source of each day's first event."""
    visit_days = (
        web_events.filter(not_null("customer_id", "ts"))
        .groupBy("customer_id", col("ts").cast("date").alias("date"))
        .agg(
            min_by("source", struct("ts", "event_id")).alias("source"),
            lit(1).alias("contacts"),
        )
    )
    return purchase_followup(visit_days, deal_uses, "source", days).withColumnRenamed(
        "contacts", "visit_days"
    )


def purchase_followup(
    contacts: DataFrame, deal_uses: DataFrame, group_col: str, days: int
) -> DataFrame:
    """Count contacts `followed` by a deal use within `days` days, with their mean time to purchase and revenue.

    The input holds a `contacts` count per `customer_id`, `date` and `group_col`. A use is attributed to
    every contact it follows. Uses are pre-aggregated per customer and day, and the range join matches each
    contact to only the one or two date buckets its window overlaps, avoiding skew from the house card.
    """

    def date_bucket(day: Column) -> Column:
        return floor(unix_date(day) / (days + 1))

    daily_revenue = (
        deal_uses.filter(not_null("customer_id", "date"))
        .groupBy("customer_id", col("date").alias("used"))
        .agg(*sums("revenue"))
        .withColumn("stretch", date_bucket(col("used")))
    )
    days_elapsed = datediff("used", "date")
    contact_count = col("contacts")
    is_in_window = days_elapsed.between(0, days)
    return (
        contacts.withColumn(
            "stretch",
            explode(
                sequence(date_bucket(col("date")), date_bucket(date_add("date", days)))
            ),
        )
        .join(daily_revenue, ["customer_id", "stretch"], "left")
        .groupBy("customer_id", "date", group_col, "contacts")
        .agg(
            F.min(when(is_in_window, days_elapsed)).alias("days_to_use"),
            F.sum(when(is_in_window, col("revenue"))).alias("revenue"),
        )
        .groupBy(group_col)
        .agg(
            *sums("contacts"),
            sum_or_zero(when(not_null("days_to_use"), contact_count)).alias("followed"),
            F.sum(contact_count * col("days_to_use")).alias("days_waited"),
            sum_or_zero(contact_count * col("revenue")).cast("double").alias("revenue"),
        )
        .select(
            group_col,
            "contacts",
            "followed",
            percent("followed", "contacts").alias("followed_pct"),
            ratio("days_waited", "followed").alias("mean_days"),
            "revenue",
        )
    )
