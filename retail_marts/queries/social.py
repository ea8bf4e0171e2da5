"""Queries on social posts and followers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import followers, social
from retail_marts.queries.shared_sql import month, percent_half_even, rounded
from retail_marts.sources.tables import read_table, read_tables

_ENGAGED_POSTS = (
    "(SELECT *, likes + comments + shares + saves AS engagement FROM posts)"
)
_REACH = "sum(views)::BIGINT AS views, sum(engagement)::BIGINT AS engagement"
_OVERALL_RATE = (
    f"{rounded('100 * sum(engagement)', 'sum(views)', 2)} AS engagement_rate"
)


def social_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social page's KPIs: reach, engagement and viewing behaviour across all posts."""
    return social.social_kpis(read_table(spark, data_dir, "posts"))


SOCIAL_KPIS_SQL = f"""
SELECT {_REACH}, {_OVERALL_RATE}, avg(watch_time) AS mean_watch_time, avg(skip_rate) AS mean_skip_rate
FROM {_ENGAGED_POSTS}
"""


def social_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and engagement by month."""
    return social.social_monthly(read_table(spark, data_dir, "posts"))


SOCIAL_MONTHLY_SQL = (
    f"SELECT {month('date')} AS month, {_REACH} FROM {_ENGAGED_POSTS} GROUP BY 1"
)


def social_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, views and engagement by platform."""
    return social.social_by_platform(read_table(spark, data_dir, "posts"))


SOCIAL_BY_PLATFORM_SQL = f"""
SELECT platform, count(*) AS posts, {_REACH}, {_OVERALL_RATE} FROM {_ENGAGED_POSTS} GROUP BY platform
"""


def post_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reach and engagement by post type."""
    return social.post_type_performance(read_table(spark, data_dir, "posts"))


POST_TYPE_PERFORMANCE_SQL = f"""
SELECT post_type, count(*) AS posts, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(comments)::BIGINT AS comments, sum(shares)::BIGINT AS shares, sum(saves)::BIGINT AS saves,
    sum(engagement)::BIGINT AS engagement, {_OVERALL_RATE}, {rounded("sum(views)", "count(views)", 0)} AS mean_views,
    {rounded("sum(engagement)", "count(engagement)", 0)} AS mean_engagement
FROM {_ENGAGED_POSTS} WHERE post_type <> '' GROUP BY post_type
"""


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's engagement metrics, with its position and label in the post picker."""
    return social.post_performance(read_table(spark, data_dir, "posts"))


POST_PERFORMANCE_SQL = f"""
SELECT post_id, row_number() OVER (ORDER BY date DESC NULLS LAST, engagement_rate DESC NULLS LAST, post_id) AS position,
    title || ' (' || strftime(date, '%d-%m-%Y') || ')' AS label, date, platform, post_type, title, category,
    views, likes, comments, shares, saves, engagement, engagement_rate, watch_time, skip_rate
FROM (SELECT *, {rounded("100 * engagement", "views", 2)} AS engagement_rate FROM {_ENGAGED_POSTS})
"""


def post_detail(spark: SparkSession, data_dir: str, position: int = 1) -> DataFrame:
    """Return the KPIs for the post at `position`, defaulting to the latest post."""
    return social.post_detail(read_table(spark, data_dir, "posts"), position)


POST_DETAIL_SQL = f"""
SELECT post_id, position, label, views, likes, comments, shares, saves, engagement
FROM ({POST_PERFORMANCE_SQL}) WHERE position = 1
"""


def top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all posts by views."""
    return social.top_posts(read_table(spark, data_dir, "posts"))


TOP_POSTS_SQL = f"""
SELECT post_id, row_number() OVER (ORDER BY views DESC NULLS LAST, post_id) AS position,
    date, platform, post_type, title, category, views, likes, comments, shares, saves, engagement
FROM {_ENGAGED_POSTS}
"""


def follower_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all follower count snapshots, oldest first."""
    return followers.follower_snapshots(read_table(spark, data_dir, "follower_counts"))


FOLLOWER_SNAPSHOTS_SQL = "SELECT * FROM follower_counts"


def follower_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's peak follower count, follower range and share of the summed peaks."""
    return followers.follower_range(read_table(spark, data_dir, "follower_counts"))


FOLLOWER_RANGE_SQL = """
SELECT platform, max(followers) AS peak_followers, max(followers) - min(followers) AS follower_range,
    100 * max(followers) / nullif(sum(max(followers)) OVER (), 0) AS share_pct
FROM follower_counts GROUP BY platform
"""


def follower_growth(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute each platform's follower growth, looking back `days` days from its latest snapshot."""
    return followers.follower_growth(
        read_table(spark, data_dir, "follower_counts"), days
    )


FOLLOWER_GROWTH_SQL = f"""
WITH latest AS (
    SELECT * FROM follower_counts WHERE platform IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY platform ORDER BY date DESC, seq DESC) = 1
)
SELECT latest.platform, latest.date AS latest_date, latest.followers, base.date AS base_date,
    base.followers AS base_followers,
    {percent_half_even("latest.followers - base.followers", "base.followers")} AS growth_pct
FROM latest LEFT JOIN follower_counts base ON base.platform = latest.platform AND base.date <= latest.date - 30
QUALIFY row_number() OVER (PARTITION BY latest.platform ORDER BY base.date DESC, base.seq DESC) = 1
"""


def post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's views as a percentage of its platform's follower count as of the post date."""
    return followers.post_reach(
        **read_tables(spark, data_dir, "posts", "follower_counts")
    )


POST_REACH_SQL = """
SELECT post_id, f.date AS snapshot_date, followers,
    CASE WHEN followers > 0 THEN 100 * views / followers END AS reach_pct
FROM posts p LEFT JOIN (SELECT * FROM follower_counts WHERE followers IS NOT NULL) f
    ON lower(trim(f.platform, ' ')) = lower(trim(p.platform, ' ')) AND f.date <= p.date
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY f.date DESC, seq DESC) = 1
"""
