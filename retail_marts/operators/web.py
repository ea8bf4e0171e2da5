"""Web shop traffic reports. Users are identified by browser, and redelivered events are deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lead,
    lit,
    lower,
    when,
)

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.functions.frames import create_local_df, union_by_name
from retail_marts.functions.ranking import top_n
from retail_marts.functions.ratios import percent, ratio, rounded_percent
from retail_marts.operators.sessions import FUNNEL_STEPS, Traffic, count_distinct_events

# Devices that are always reported, the tracker's missing-value placeholder, and whitespace trimmed from search terms.
MAIN_DEVICES = ("desktop", "mobile", "tablet")
NOT_SET = "(not set)"
WHITE_SPACE = " \t\r\n"

# Minimum bar width in the funnel chart, as a percentage of the widest bar.
MIN_FUNNEL_WIDTH = 35


def period_kpis(traffic: Traffic) -> DataFrame:
    """Return days, users, sessions, page views and engagement rate per period. Metrics are 0 for empty periods."""
    period_lengths = [(name, period.days) for name, period in traffic.periods.items()]
    # Each user has exactly one first session, so counting those avoids a distinct count.
    sessions = traffic.sessions.selectExpr(
        "period", "engaged", "session_no = 1 AS first_of_user"
    )
    page_views = traffic.event_counts.filter(col("event_name") == "page_view")
    return (
        union_by_name(
            create_local_df(traffic.spark, period_lengths, "period string, days int"),
            sessions,
            page_views,
        )
        .groupBy("period")
        .agg(
            F.max("days").alias("days"),
            count_if("first_of_user").alias("users"),
            count("engaged").alias("sessions"),
            sum_or_zero("events").alias("page_views"),
            coalesce(ratio("count_if(engaged)", "count(engaged)"), lit(0.0)).alias(
                "engagement_rate"
            ),
        )
    )


def web_kpis(traffic: Traffic) -> DataFrame:
    """Return `period_kpis` for single-period traffic."""
    return period_kpis(traffic).drop("period", "days")


def daily_activity(traffic: Traffic) -> DataFrame:
    """Count users and sessions per period and day with events. A session spanning midnight counts on both days."""
    # A user's session numbers are consecutive within a day, so their range gives the distinct count.
    session_count = when(
        not_null("user_id"), F.max("session_no") - F.min("session_no") + 1
    )
    return (
        traffic.visits.groupBy("period", "user_id", "date")
        .agg(session_count.alias("sessions"))
        .groupBy("date", "period")
        .agg(count("user_id").alias("users"), sum_or_zero("sessions").alias("sessions"))
    )


def web_daily(traffic: Traffic) -> DataFrame:
    """Return `daily_activity` for single-period traffic."""
    return daily_activity(traffic).drop("period")


def web_top_pages(traffic: Traffic, n: int = 20) -> DataFrame:
    """Return the `n` most viewed page paths, including query strings."""
    views = count_distinct_events(
        traffic.events.filter(col("event_name") == "page_view"), "page_path"
    )
    return top_n(
        views, n, desc("events"), asc_nulls_last("page_path")
    ).withColumnRenamed("events", "page_views")


def web_sources(traffic: Traffic, n: int = 20) -> DataFrame:
    """Return the `n` traffic sources that started the most sessions."""
    session_counts = traffic.sessions.groupBy("source").agg(
        count("*").alias("sessions")
    )
    return top_n(session_counts, n, desc("sessions"), asc_nulls_last("source"))


def web_devices(traffic: Traffic) -> DataFrame:
    """Count users per device, with their share of the total. A user counts once per device used."""
    device_users = (
        traffic.events.filter(not_null("user_id"))
        .select("device", "user_id")
        .distinct()
    )
    main_devices = create_local_df(
        traffic.spark, [(device,) for device in MAIN_DEVICES], "device string"
    )
    return share_of_total(
        union_by_name(device_users, main_devices)
        .groupBy("device")
        .agg(count("user_id").alias("users")),
        "users",
    )


def share_of_total(
    summary: DataFrame, value_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `share_pct`, each row's percentage of the `value_column` total. Meant for small inputs, e.g. donut charts."""
    with_total = summary.withColumn(
        "total", F.sum(value_column).over(Window.partitionBy(*within))
    )
    return with_total.withColumn("share_pct", percent(value_column, "total")).drop(
        "total"
    )


def web_search_terms(traffic: Traffic, n: int = 10) -> DataFrame:
    """Return the valid terms among the `n` most frequent values of `search_term`.

    Null, blank and `NOT_SET` terms are filtered out after the limit is applied, so fewer than
    `n` rows may remain. `frequent_searches` filters them out first.
    """
    term = col("search_term")
    top_terms = (
        count_distinct_events(traffic.events, "search_term")
        .orderBy(desc("events"), term.asc_nulls_last())
        .limit(n)
    )
    return top_terms.filter((btrim(term, lit(WHITE_SPACE)) != "") & (term != NOT_SET))


def frequent_searches(web_events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the trimmed, lowercased terms that account for at least `min_share` of all-time searches.

    Counts are exact. Deduplicating redelivered events already requires a shuffle, after which an
    approximate sketch would save little over exact counting.
    """
    searches = (
        web_events.filter(col("event_name") == "search")
        .withColumn("term", lower(btrim("search_term", lit(WHITE_SPACE))))
        .filter(~col("term").isin("", NOT_SET))
    )
    counts = count_distinct_events(searches, "term").withColumnRenamed(
        "events", "searches"
    )
    with_total = counts.withColumn(
        "total_searches", counts.agg(F.sum("searches")).scalar()
    )
    return with_total.filter(ratio("searches", "total_searches") >= min_share)


def web_funnel_counts(
    traffic: Traffic, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return event counts per period and funnel step. Steps without events are omitted."""
    return traffic.event_counts.filter(col("event_name").isin(*steps))


def funnel_steps(counts: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Number the funnel steps and join their event counts from `web_funnel_counts`, defaulting to 0."""
    numbered_steps = create_local_df(
        counts.sparkSession, enumerate(steps, start=1), "step int, event_name string"
    )
    return (
        numbered_steps.join(counts, "event_name", "left")
        .select("step", "event_name", "events")
        .fillna({"events": 0})
    )


def funnel_conversion(steps: DataFrame) -> DataFrame:
    """Add the next-step conversion rate, drop-off rate and chart bar width to the output of `funnel_steps`.

    Conversion is a ratio of event counts and is not tracked per session, so it can exceed 100%.
    """
    conversion = coalesce(
        rounded_percent("following", "events", 1, half_even=True), lit(0.0)
    )
    width = rounded_percent("events", "greatest(largest, 1)", 0, half_even=True).cast(
        "int"
    )
    return (
        steps.withColumn("following", lead("events").over(Window.orderBy("step")))
        .withColumn("largest", F.max("events").over(Window.partitionBy()))
        .withColumn("conversion_pct", when(not_null("following"), conversion))
        .withColumn("drop_off_pct", F.round(100 - col("conversion_pct"), 1))
        .withColumn("width_pct", greatest(width, lit(MIN_FUNNEL_WIDTH)))
        .drop("following", "largest")
    )


def checkout_funnel(traffic: Traffic, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Build the funnel chart data for a single period: event count, conversion and drop-off per step."""
    return funnel_conversion(funnel_steps(web_funnel_counts(traffic, steps), steps))
