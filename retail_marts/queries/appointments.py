"""Queries on appointments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import appointments, followup
from retail_marts.queries.shared_sql import month, percent_half_even
from retail_marts.sources.tables import read_table, read_tables


def appointments_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking count, share of bookings and rank for each service."""
    return appointments.appointments_by_service(
        read_table(spark, data_dir, "appointments")
    )


APPOINTMENTS_BY_SERVICE_SQL = f"""
SELECT service, count(*) AS bookings, {percent_half_even("count(*)", "(SELECT count(*) FROM appointments)")} AS share_pct,
    CAST(row_number() OVER (ORDER BY count(*) DESC, service NULLS LAST) AS INT) AS position
FROM appointments GROUP BY service
"""


def top_services(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` services by booking count for the appointment page's bar chart."""
    return appointments.top_services(read_table(spark, data_dir, "appointments"), n)


TOP_SERVICES_SQL = f"SELECT position, service, bookings FROM ({APPOINTMENTS_BY_SERVICE_SQL}) WHERE position <= 10"


def appointments_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bookings per month."""
    return appointments.appointments_monthly(
        read_table(spark, data_dir, "appointments")
    )


APPOINTMENTS_MONTHLY_SQL = f"SELECT {month('date')} AS month, count(*) AS bookings FROM appointments GROUP BY 1"


def appointment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for the appointment page's four KPI cards."""
    return appointments.appointment_kpis(read_table(spark, data_dir, "appointments"))


APPOINTMENT_KPIS_SQL = f"""
WITH busiest AS (SELECT * FROM ({APPOINTMENTS_BY_SERVICE_SQL}) WHERE position = 1)
SELECT count(*) AS bookings, count(DISTINCT service) AS services,
    (SELECT avg(bookings) FROM ({APPOINTMENTS_MONTHLY_SQL})) AS monthly_mean,
    (SELECT service FROM busiest) AS top_service, (SELECT bookings FROM busiest) AS top_service_bookings
FROM appointments
"""


def appointment_followup(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each service's conversion metrics for deal purchases within `days` days after an appointment."""
    return followup.appointment_followup(
        **read_tables(spark, data_dir, "appointments", "deal_uses"), days=days
    )


APPOINTMENT_FOLLOWUP_SQL = """
WITH kept AS (
    SELECT *, row_number() OVER () AS booking FROM appointments
    WHERE customer_id IS NOT NULL AND date IS NOT NULL AND lower(trim(cancelled, ' ')) IS DISTINCT FROM 'ja'
),
outcomes AS (
    SELECT service, min(u.date - kept.date) AS wait, sum(revenue) AS revenue
    FROM kept LEFT JOIN deal_uses u ON u.customer_id = kept.customer_id AND u.date BETWEEN kept.date AND kept.date + 30
    GROUP BY booking, service
)
SELECT service, count(*) AS bookings, count(wait) AS followed, 100 * count(wait) / count(*) AS followed_pct,
    avg(wait) AS mean_days, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM outcomes GROUP BY service
"""
