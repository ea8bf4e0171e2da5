"""Web shop metrics before and after a pilot. Every report takes `Traffic.around(web_events, pilot)`.

Counts are not normalised for period length, which may differ. `pilot_kpis` reports each period's
length in days, and `pilot_significance` compares proportions, which do not depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.functions.display import format_percent_change
from retail_marts.functions.frames import create_local_df, union_by_name
from retail_marts.functions.ratios import percent_change, ratio
from retail_marts.operators import web
from retail_marts.operators.sessions import GOALS, Traffic

PERIODS = ("before", "after")
MOBILE_SESSIONS = "mobile_sessions"


def pilot_kpis(traffic: Traffic) -> DataFrame:
    """Return days, users, sessions, page views and engagement rate for both periods."""
    return web.period_kpis(traffic)


def pilot_funnel(traffic: Traffic) -> DataFrame:
    """Count events per funnel step for both periods."""
    return web.web_funnel_counts(traffic)


def pilot_daily(traffic: Traffic) -> DataFrame:
    """Return daily session counts, with one series per period."""
    return web.daily_activity(traffic).filter(col("sessions") > 0).drop("users")


def pilot_devices(traffic: Traffic) -> DataFrame:
    """Count sessions per period and device, with their share of the period. A session counts once per device used."""
    session_counts = (
        traffic.visits.filter(not_null("user_id"))
        .select("period", "user_id", "session_no", "device")
        .distinct()
        .groupBy("period", "device")
        .agg(count("*").alias("sessions"))
    )
    return web.share_of_total(session_counts, "sessions", within=["period"])


def pilot_uplift(traffic: Traffic) -> DataFrame:
    """Compute the percent change in carts, checkouts, purchases and mobile sessions.

    Zero counts are handled in two ways. `uplift_pct` is 0 for an event missing from either period,
    since it may not have been tracked. `conclusion_pct` treats zeros as real counts and clamps the
    denominator to at least 1.
    """
    metrics = create_local_df(
        traffic.spark, [(name,) for name in (*GOALS, MOBILE_SESSIONS)], "metric string"
    )
    goal_counts = web.web_funnel_counts(traffic, GOALS).selectExpr(
        "period", "event_name AS metric", "events AS n"
    )
    mobile_sessions = traffic.sessions.filter("on_mobile").selectExpr(
        "period", f"'{MOBILE_SESSIONS}' AS metric", "1 AS n"
    )
    counts = (
        sum_or_zero(when(col("period") == name, col("n"))).alias(f"{name}_count")
        for name in PERIODS
    )
    is_untracked = (col("metric") != MOBILE_SESSIONS) & (
        least("before_count", "after_count") == 0
    )
    return (
        union_by_name(metrics, goal_counts, mobile_sessions)
        .groupBy("metric")
        .agg(*counts)
        .withColumn(
            "uplift_pct",
            when(is_untracked, 0.0).otherwise(
                percent_change("after_count", "before_count")
            ),
        )
        .withColumn(
            "conclusion_pct",
            percent_change(
                "after_count", "before_count", base="greatest(before_count, 1)"
            ),
        )
    )


def pilot_conclusion(traffic: Traffic) -> DataFrame:
    """Return each metric's `conclusion_pct` from `pilot_uplift` as `change_pct`, with a display label."""
    change = col("conclusion_pct")
    return pilot_uplift(traffic).select(
        "metric",
        change.alias("change_pct"),
        format_percent_change(change).alias("label"),
    )


def pilot_significance(traffic: Traffic) -> DataFrame:
    """Run a two-proportion z-test on each goal's session conversion rate, for all and for mobile sessions."""
    in_period = {name: col("period") == name for name in PERIODS}
    audience_filters = {"all": lit(True), "mobile": col("on_mobile")}
    sample_counts = [
        struct(
            lit(audience).alias("audience"),
            lit(goal).alias("event_name"),
            count_if(in_audience & in_period["before"]).alias("n_before"),
            count_if(in_audience & in_period["before"] & col(goal)).alias(
                "hits_before"
            ),
            count_if(in_audience & in_period["after"]).alias("n_after"),
            count_if(in_audience & in_period["after"] & col(goal)).alias("hits_after"),
        )
        for audience, in_audience in audience_filters.items()
        for goal in GOALS
    ]
    pooled_rate = ratio("hits_before + hits_after", "n_before + n_after")
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (ratio("1", "n_before") + ratio("1", "n_after"))
    )
    rate_difference = ratio("hits_after", "n_after") - ratio("hits_before", "n_before")
    return (
        traffic.sessions.agg(array(*sample_counts).alias("tests"))
        .select(inline("tests"))
        .withColumn("z_score", try_divide(rate_difference, standard_error))
    )
