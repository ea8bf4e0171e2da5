"""Streaming aggregation of monthly deal revenue per member city."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from retail_marts.functions.columns import as_doubles, month_start, sum_or_zero, sums
from retail_marts.operators.members import member_cities
from retail_marts.streaming.job import UpsertJob

TOTALS = ("uses", "revenue", "discount")


class CityRevenue(UpsertJob):
    """Aggregate uses, revenue and discount per month and city, using a snapshot of `members` from the first batch.

    A streaming query cannot aggregate, join and aggregate again, and joining raw rows would skew
    the join by sending all house card uses to one task. The stored table holds the state instead:
    each batch is pre-aggregated per customer, joined to cities, and added to the affected totals.
    """

    source_table = "deal_uses"
    columns = "month date, city string, uses long, revenue decimal(38, 2), discount decimal(38, 2)"
    keys = ("month", "city")

    def __init__(self, spark: SparkSession, folder: str, members: DataFrame):
        super().__init__(spark, folder)
        self.members = members

    @cached_property
    def cities(self) -> DataFrame:
        return (self.folder / f"cities-{uuid.uuid4().hex}").hold(
            member_cities(self.members)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "customer_id", month_start("date"), "revenue", "discount"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = (
            batch_df.groupBy("customer_id", "month")
            .agg(count("*").alias("uses"), *sums("revenue", "discount"))
            .join(self.cities, "customer_id", "left")
        )
        self.table.accumulate(
            batch_id, batch_totals, *(sum_or_zero(name).alias(name) for name in TOTALS)
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumns(as_doubles("revenue", "discount"))
