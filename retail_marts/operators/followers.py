"""Social account metrics from irregular follower count snapshots. A higher `seq` supersedes a lower one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    isnull,
    lag,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from retail_marts.functions.columns import not_null
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.ratios import percent, percent_change


def follower_snapshots(follower_counts: DataFrame) -> DataFrame:
    """Return all snapshots in date order, as the time series for the follower chart."""
    return follower_counts.orderBy(asc_nulls_last("date"), "seq")


def follower_range(follower_counts: DataFrame) -> DataFrame:
    """Compute each account's peak follower count, range (max - min), and share of the sum of all peaks."""
    peaks = follower_counts.groupBy("platform").agg(
        F.max("followers").alias("peak_followers"),
        (F.max("followers") - F.min("followers")).alias("follower_range"),
    )
    # The number of accounts grows with the business, so use a scalar subquery to avoid a single-partition window.
    return (
        peaks.withColumn("audience", peaks.agg(F.sum("peak_followers")).scalar())
        .withColumn("share_pct", percent("peak_followers", "audience"))
        .drop("audience")
    )


def follower_growth(follower_counts: DataFrame, days: int = 30) -> DataFrame:
    """Compare each account's latest snapshot with the most recent one at least `days` days older."""
    base_date = when(col("date") <= date_sub("latest_date", days), col("date"))
    return (
        _deduplicate_daily_counts(follower_counts)
        .withColumn("latest_date", F.max("date").over(Window.partitionBy("platform")))
        .groupBy("platform", "latest_date")
        .agg(
            max_by("followers", "date").alias("followers"),
            F.max(base_date).alias("base_date"),
            max_by("followers", base_date).alias("base_followers"),
        )
        .withColumn("growth_pct", percent_change("followers", "base_followers"))
    )


def post_reach(posts: DataFrame, follower_counts: DataFrame) -> DataFrame:
    """Compute each post's views as a percentage of its account's followers as of the post date.

    The two tables spell account names differently, so the join key is trimmed and lowercased. The as-of
    join runs on one row per account and day, which avoids skew from high-volume accounts.
    """
    account_key = lower(trim("platform"))
    posts = posts.select("post_id", account_key.alias("platform"), "date", "views")
    snapshots = _deduplicate_daily_counts(
        follower_counts.filter(not_null("followers")).withColumn(
            "platform", account_key
        )
    )
    post_dates = (
        posts.filter(not_null("platform", "date")).select("platform", "date").distinct()
    )

    snapshot = when(
        not_null("followers"), struct(col("date").alias("snapshot_date"), "followers")
    )
    followers_as_of = (
        union_by_name(snapshots, post_dates)
        .withColumn(
            "latest",
            F.max(snapshot).over(Window.partitionBy("platform").orderBy("date")),
        )
        .filter(isnull("followers"))
        .select("platform", "date", "latest.*")
    )
    reach = when(col("followers") > 0, percent("views", "followers"))
    return posts.join(followers_as_of, ["platform", "date"], "left").select(
        "post_id", "snapshot_date", "followers", reach.alias("reach_pct")
    )


def follower_changes(follower_counts: DataFrame) -> DataFrame:
    """Compute the `change` since the previous snapshot per account and `date`, normalizing names as in `post_reach`."""
    snapshots = follower_counts.filter(not_null("followers")).withColumn(
        "platform", lower(trim("platform"))
    )
    prev_count = lag("followers", 1, 0).over(
        Window.partitionBy("platform").orderBy("date")
    )
    return _deduplicate_daily_counts(snapshots).select(
        "platform", "date", (col("followers") - prev_count).alias("change")
    )


def _deduplicate_daily_counts(follower_counts: DataFrame) -> DataFrame:
    return (
        follower_counts.filter(not_null("platform", "date"))
        .groupBy("platform", "date")
        .agg(max_by("followers", "seq").alias("followers"))
    )
