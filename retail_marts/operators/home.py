"""Headline KPIs for the dashboard's home page."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from retail_marts.functions.display import (
    NOT_APPLICABLE,
    count_text,
    euro_text,
    percent_text,
)
from retail_marts.functions.frames import combine_single_rows, union_by_name
from retail_marts.operators.appointments import appointment_total
from retail_marts.operators.deals import customer_kpis, revenue_kpis, revenue_trend
from retail_marts.operators.newsletters import newsletter_kpis


def home_kpi_report(
    deal_uses: DataFrame,
    newsletters: DataFrame,
    appointments: DataFrame,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Build KPI cards for revenue, customers, open rate and bookings. The revenue card includes the monthly trend.

    If `deal_uses` is an aggregate without customer data, pass the customer-level aggregate as `customers`.
    """
    trend = revenue_trend(deal_uses).select(col("label").alias("trend"))
    return union_by_name(
        combine_single_rows(
            _build_kpi_card("revenue", revenue_kpis(deal_uses), euro_text), trend
        ),
        _build_kpi_card(
            "customers",
            customer_kpis(deal_uses if customers is None else customers),
            count_text,
        ),
        _build_kpi_card("open_rate", newsletter_kpis(newsletters), percent_text),
        _build_kpi_card("appointments", appointment_total(appointments), count_text),
    )


def _build_kpi_card(
    metric: str, kpi_df: DataFrame, formatter: Callable[[Column], Column]
) -> DataFrame:
    value = col("value")
    return kpi_df.toDF("value").select(
        lit(metric).alias("metric"),
        value.cast("double"),
        coalesce(formatter(value), lit(NOT_APPLICABLE)).alias("display"),
    )
