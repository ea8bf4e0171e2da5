"""Identity resolution: group browsers into visitors based on shared customer logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from retail_marts.functions.columns import not_null, sums
from retail_marts.functions.frames import union_by_name
from retail_marts.graphs.components import component_labels, contract_partition_edges
from retail_marts.sources.paths import materialize


def visitor_identity(web_events: DataFrame) -> DataFrame:
    """Map each browser to a visitor, identified by its lowest `user_id`, with its browser and customer counts.

    Visitors are the connected components of browsers linked by logins. Each customer's lowest `user_id`
    is the anchor that their other browsers link to, so the graph has no customer nodes and contains
    only the few browsers that are linked to another.
    """
    id_pairs = (
        web_events.filter(not_null("user_id"))
        .select("user_id", "customer_id")
        .distinct()
    )
    id_pairs = materialize(id_pairs, "browsers")
    logins = id_pairs.filter(not_null("customer_id"))
    anchors = logins.groupBy("customer_id").agg(F.min("user_id").alias("anchor"))
    edges = (
        logins.join(anchors, "customer_id")
        .select("user_id", "anchor")
        .filter("user_id <> anchor")
    )
    labels = component_labels(
        contract_partition_edges(edges.hint("rebalance", "anchor"))
    ).withColumnRenamed("node", "user_id")

    browsers = (
        union_by_name(
            id_pairs.select("user_id"),
            anchors.withColumnRenamed("anchor", "user_id"),
            labels,
        )
        .groupBy("user_id")
        .agg(
            count("customer_id").alias("customers"),
            F.max("component").alias("component"),
        )
    )
    singletons = browsers.filter(isnull("component")).selectExpr(
        "*", "user_id AS visitor_id", "1L AS browsers"
    )
    visitors = (
        browsers.filter(not_null("component"))
        .groupBy("component")
        .agg(
            F.min("user_id").alias("visitor_id"),
            count("*").alias("browsers"),
            *sums("customers"),
        )
    )
    return union_by_name(singletons, labels.join(visitors, "component")).select(
        "user_id", "visitor_id", "browsers", "customers"
    )
