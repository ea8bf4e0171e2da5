"""Deal affinity: co-occurrence and lift of deals used by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from retail_marts.functions.columns import not_null
from retail_marts.graphs.cooccurrence import count_cooccurrences
from retail_marts.operators.deals import HAS_CODE
from retail_marts.sources.paths import materialize


def customer_deals(deal_uses: DataFrame) -> DataFrame:
    """Materialize and return the distinct (`customer_id`, `pricing_code`) pairs."""
    interactions = (
        deal_uses.filter(not_null("customer_id"))
        .filter(HAS_CODE)
        .select("customer_id", "pricing_code")
    )
    return materialize(interactions.distinct(), "customer-deals")


def customers_per_deal(interactions: DataFrame) -> DataFrame:
    """Count the `customers` per `pricing_code` in the output of `customer_deals`."""
    return interactions.groupBy("pricing_code").agg(count("*").alias("customers"))


def deal_pairs(interactions: DataFrame) -> DataFrame:
    """Return the co-occurring code pairs in `customer_deals`, with shared and per-deal customer counts."""
    customer_counts = customers_per_deal(interactions)
    return (
        count_cooccurrences(interactions)
        .toDF("code_a", "code_b", "customers_both")
        .join(customer_counts.toDF("code_a", "customers_a"), "code_a")
        .join(customer_counts.toDF("code_b", "customers_b"), "code_b")
        .select("code_a", "code_b", "customers_both", "customers_a", "customers_b")
    )


def deal_affinity(deal_uses: DataFrame) -> DataFrame:
    """Return `deal_pairs` with `lift`: the ratio of observed shared customers to those expected under independence."""
    interactions = customer_deals(deal_uses)
    total_customers = interactions.agg(
        count_distinct("customer_id").cast("double")
    ).scalar()
    lift = (
        col("customers_both")
        * total_customers
        / (col("customers_a").cast("double") * col("customers_b"))
    )
    return deal_pairs(interactions).withColumn("lift", lift)
