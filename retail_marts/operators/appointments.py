"""In-store appointment reports. There is no booking ID, so identical rows count as separate bookings.

All of these reports include cancelled bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count, desc, trim, when

from retail_marts.functions.columns import month_start, sum_or_zero
from retail_marts.functions.frames import combine_single_rows
from retail_marts.functions.ranking import rank_summary, top_n
from retail_marts.functions.ratios import rounded_percent


def is_cancelled() -> Column:
    """Parse `cancelled` as a boolean from Dutch 'Ja' or 'Nee' (case-insensitive); other values become null."""
    trimmed = trim("cancelled")
    return when(trimmed.rlike(r"(?i)^ja\z"), True).when(
        trimmed.rlike(r"(?i)^nee\z"), False
    )


def appointment_total(appointments: DataFrame) -> DataFrame:
    """Return the total booking count as a single row."""
    return appointments.agg(count("*").alias("bookings"))


def appointments_monthly(appointments: DataFrame) -> DataFrame:
    """Count bookings per month. Bookings without a date are grouped under a null month."""
    return appointments.groupBy(month_start("date")).agg(count("*").alias("bookings"))


def appointments_monthly_mean(appointments: DataFrame) -> DataFrame:
    """Return the mean of `appointments_monthly` as a single row, excluding months without bookings."""
    return appointments_monthly(appointments).agg(avg("bookings").alias("monthly_mean"))


def appointments_by_service(appointments: DataFrame) -> DataFrame:
    """Rank all services by booking count, with each service's share of the total."""
    shares = (
        _bookings_per_service(appointments)
        .withColumn("total", F.sum("bookings").over(Window.partitionBy()))
        .select(
            "service",
            "bookings",
            rounded_percent("bookings", "total", 1, half_even=True).alias("share_pct"),
        )
    )
    return rank_summary(shares, *_bookings_sort_order())


def top_services(appointments: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most booked services."""
    return top_n(_bookings_per_service(appointments), n, *_bookings_sort_order())


def busiest_service(appointments: DataFrame) -> DataFrame:
    """Return the most booked service and its booking count; empty if there are no bookings."""
    return top_services(appointments, 1).selectExpr(
        "service AS top_service", "bookings AS top_service_bookings"
    )


def appointment_kpis(appointments: DataFrame) -> DataFrame:
    """Return a single row with the booking count, service count, monthly mean and most booked service."""
    totals = _bookings_per_service(appointments).agg(
        sum_or_zero("bookings").alias("bookings"), count("service").alias("services")
    )
    return combine_single_rows(
        totals, appointments_monthly_mean(appointments), busiest_service(appointments)
    )


def _bookings_per_service(appointments: DataFrame) -> DataFrame:
    return appointments.groupBy("service").agg(count("*").alias("bookings"))


def _bookings_sort_order() -> list[Column]:
    return [desc("bookings"), asc_nulls_last("service")]
