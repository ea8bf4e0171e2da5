"""Social media post metrics. A `platform` identifies one account on one network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from retail_marts.functions.columns import month_start
from retail_marts.functions.frames import run_sql
from retail_marts.functions.ranking import (
    MIN_ROWS_PER_RANGE,
    number_rows,
    number_rows_sql,
    top_n,
)
from retail_marts.functions.ratios import rounded_ratio_sql, row_rate_sql

# A post's engagement is null if any component is null, but its views still count towards totals.
ENGAGEMENT = "likes + comments + shares + saves"
ENGAGEMENT_RATE = rounded_ratio_sql("engagement", "views", 2, scale=100)

# Sort keys and label expression for the post picker.
NEWEST_FIRST = (
    "date IS NULL",
    "-unix_date(date)",
    "engagement_rate IS NULL",
    "-engagement_rate",
    "post_id",
)
POST_LABEL_SQL = "concat(title, ' (', date_format(date, 'dd-MM-yyyy'), ')')"

DESCRIPTIVE_COLUMNS = ("date", "platform", "post_type", "title", "category")
COUNT_COLUMNS = ("views", "likes", "comments", "shares", "saves", "engagement")


def social_kpis(posts: DataFrame) -> DataFrame:
    """Return one row with total views and engagement, the engagement rate, and mean watch time and skip rate."""
    means = (avg(name).alias(f"mean_{name}") for name in ("watch_time", "skip_rate"))
    return posts.agg(*_reach_aggregates(), *means).selectExpr(
        "views",
        "engagement",
        f"{ENGAGEMENT_RATE} AS engagement_rate",
        "mean_watch_time",
        "mean_skip_rate",
    )


def social_monthly(posts: DataFrame) -> DataFrame:
    """Sum views and engagement per month. Posts with a null date are grouped into one row."""
    return posts.groupBy(month_start("date")).agg(*_reach_aggregates())


def social_by_platform(posts: DataFrame) -> DataFrame:
    """Aggregate post count, views and engagement per account."""
    totals = posts.groupBy("platform").agg(
        count("*").alias("posts"), *_reach_aggregates()
    )
    return totals.withColumn("engagement_rate", expr(ENGAGEMENT_RATE))


def post_type_performance_sql(posts: str) -> str:
    """Build the `post_type_performance` query over a named relation, so it can also define a view."""
    return f"""
        SELECT post_type, posts, {", ".join(COUNT_COLUMNS)},
            {ENGAGEMENT_RATE} AS engagement_rate,
            {rounded_ratio_sql("views", "posts_with_views", 0)} AS mean_views,
            {rounded_ratio_sql("engagement", "posts_with_engagement", 0)} AS mean_engagement
        FROM (
            SELECT post_type, count(*) AS posts, {", ".join(f"sum({name}) AS {name}" for name in COUNT_COLUMNS)},
                count(views) AS posts_with_views, count(engagement) AS posts_with_engagement
            FROM (SELECT *, {ENGAGEMENT} AS engagement FROM {posts})
            WHERE post_type <> '' GROUP BY post_type
        )
    """


def post_type_performance(posts: DataFrame) -> DataFrame:
    """Return totals, engagement rate and means rounded to whole numbers for each non-empty post type."""
    return run_sql(post_type_performance_sql("{posts}"), posts=posts)


def post_performance_sql(posts: str) -> str:
    """Build the `post_performance` query over a named relation, so it can also define a view."""
    return f"""
        SELECT post_id, position, {POST_LABEL_SQL} AS label, {", ".join(DESCRIPTIVE_COLUMNS + COUNT_COLUMNS)},
            engagement_rate, watch_time, skip_rate
        FROM ({number_rows_sql(_rated_posts_sql(posts), ", ".join(NEWEST_FIRST))})
    """


def post_performance(posts: DataFrame) -> DataFrame:
    """Return each post with its engagement, engagement rate and post picker label, numbered newest first."""
    return run_sql(post_performance_sql("{posts}"), posts=posts)


def post_detail(posts: DataFrame, position: int) -> DataFrame:
    """Return the counts for the post at `position` in `post_performance`; position 1 is the newest.

    Small positions use a top-k query to avoid ranking every post.
    """
    if 1 <= position <= MIN_ROWS_PER_RANGE:
        with_rates = run_sql(_rated_posts_sql("{posts}"), posts=posts).withColumn(
            "label", expr(POST_LABEL_SQL)
        )
        ranked = top_n(with_rates, position, *map(expr, NEWEST_FIRST))
    else:
        ranked = post_performance(posts)
    selected_post = ranked.filter(col("position") == position)
    return selected_post.select(
        "post_id", col("position").cast("long"), "label", *COUNT_COLUMNS
    )


def top_posts(posts: DataFrame) -> DataFrame:
    """Rank all posts by views in descending order, with nulls last."""
    with_engagement = posts.withColumn("engagement", expr(ENGAGEMENT))
    return number_rows(with_engagement, "views IS NULL, -views, post_id").select(
        "post_id", "position", *DESCRIPTIVE_COLUMNS, *COUNT_COLUMNS
    )


def _rated_posts_sql(posts: str) -> str:
    engagement_sql = f"SELECT *, {ENGAGEMENT} AS engagement FROM {posts}"
    return f"(SELECT *, {row_rate_sql('engagement', 'views', 2)} AS engagement_rate FROM ({engagement_sql}))"


def _reach_aggregates() -> list[Column]:
    return [F.sum("views").alias("views"), F.sum(expr(ENGAGEMENT)).alias("engagement")]
