"""Queries that train models on historical data. By default, the latest period is held out for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_marts.models import (
    cancellations,
    clusters,
    customer_value,
    dormancy,
    forecast,
    recommendations,
)
from retail_marts.periods import Period
from retail_marts.queries.defaults import LATEST_MONTH, LATEST_QUARTER, TODAY
from retail_marts.sources.tables import read_table, read_tables


def dormancy_prediction(
    spark: SparkSession, data_dir: str, period: Period = LATEST_QUARTER
) -> DataFrame:
    """Predict each customer's dormancy risk over ``period`` for win-back campaigns."""
    return dormancy.dormancy_prediction(
        **read_tables(spark, data_dir, "deal_uses", "members"), period=period
    )


def customer_value_prediction(
    spark: SparkSession, data_dir: str, period: Period = LATEST_QUARTER
) -> DataFrame:
    """Predict each customer's deal revenue over ``period`` for offer targeting."""
    return customer_value.customer_value_prediction(
        read_table(spark, data_dir, "deal_uses"), period
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return clusters.customer_clusters(read_table(spark, data_dir, "deal_uses"), as_of)


def deal_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_QUARTER.start
) -> DataFrame:
    """Recommend five deals for each customer."""
    return recommendations.deal_recommendations(
        read_table(spark, data_dir, "deal_uses"), cutoff
    )


def cancellation_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_QUARTER.start
) -> DataFrame:
    """Predict each booking's cancellation risk for staff planning."""
    return cancellations.cancellation_prediction(
        read_table(spark, data_dir, "appointments"), cutoff
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, period: Period = LATEST_MONTH
) -> DataFrame:
    """Return forecast and actual daily deal revenue by category over ``period``."""
    return forecast.revenue_forecast(read_table(spark, data_dir, "deal_uses"), period)
