"""Item co-occurrence: the number of owners shared by each pair of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, sort_array

ITEMS_PER_BLOCK = 64


def count_cooccurrences(
    owner_items_df: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Count the shared `owners` of each co-occurring item pair, where `item_a` sorts before `item_b`.

    `owner_items_df` must contain distinct, non-null (owner, item) rows. Each item in an owner's
    sorted basket is paired with those after it, and pairs are aggregated map-side, so only counts
    are shuffled. Large baskets are first split into blocks and repartitioned, so that even an owner
    of every item is spread across the cluster.
    """
    baskets_df = (
        owner_items_df.toDF("owner", "item")
        .groupBy("owner")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    blocks_df = baskets_df.selectExpr(
        "*", f"explode(sequence(1, size(items), {items_per_block})) AS first"
    )
    suffixes_df = blocks_df.selectExpr(
        "owner", "first", "slice(items, first, size(items)) AS rest"
    )
    return (
        suffixes_df.repartition(
            int(owner_items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "owner",
            "first",
        )
        .selectExpr(
            "rest", f"posexplode(slice(rest, 1, {items_per_block})) AS (at, item_a)"
        )
        .selectExpr("item_a", "explode(slice(rest, at + 2, size(rest))) AS item_b")
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("owners"))
    )
