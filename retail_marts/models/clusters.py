"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.sources.paths import materialize

MEASURES = ("recency_days", "uses", "revenue")


def customer_clusters(
    deal_uses: DataFrame, as_of: date, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's recency, uses and revenue up to `as_of`, with their k-means `cluster`.

    Features are log-transformed and standardized so that a few very large customers do not
    dominate the segments. Clusters are numbered in descending order of revenue.
    """
    rfm_df = materialize(
        deal_uses.filter(not_null("customer_id") & (col("date") <= as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("date")).alias("recency_days"),
            count("*").alias("uses"),
            sum_or_zero("revenue").cast("double").alias("revenue"),
        ),
        "customer-measures",
    )
    log_features = [log1p(greatest(name, lit(0))) for name in MEASURES]
    n_customers, means, stddevs = rfm_df.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if n_customers == 0:
        return rfm_df.withColumn("cluster", lit(0))

    z_scores = [
        (feature - mean) / (stddev or 1)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = rfm_df.select(array_to_vector(array(*z_scores)).alias("features"))
    centroids = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, tol=0.01)
        .fit(features_df)
        .clusterCenters()
    )
    centroids.sort(key=lambda centroid: -centroid[MEASURES.index("revenue")])

    distances = array(
        *(
            sum((x - float(c)) ** 2 for x, c in zip(z_scores, centroid, strict=True))
            for centroid in centroids
        )
    )
    return rfm_df.withColumn(
        "cluster", array_position(distances, array_min(distances)).cast("int") - 1
    )
