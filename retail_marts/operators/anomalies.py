"""Detect daily metrics that deviate from their weekday baseline, e.g. after a missed or duplicate load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    to_date,
)

from retail_marts.functions.frames import union_by_name
from retail_marts.periods import Period
from retail_marts.sources.tables import MAX_DECIMAL_PLACES

HISTORY_WEEKS = 8
ALERT_THRESHOLD = 3.5
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826
# Leaves precision headroom for summing and doubling the medians; otherwise Spark would reduce the scale.
EXACT_DECIMAL_TYPE = f"decimal(30, {MAX_DECIMAL_PLACES})"


def daily_series(
    deal_uses: DataFrame, appointments: DataFrame, web_events: DataFrame, period: Period
) -> DataFrame:
    """Aggregate revenue, bookings and web events to one `value` per `metric`, `label` and `date` that has data."""

    def aggregate_daily(
        metric: str, df: DataFrame, label_col: str, agg_expr: Column
    ) -> DataFrame:
        grouped = df.filter(col("date").between(period.start, period.end)).groupBy(
            col(label_col).alias("label"), "date"
        )
        return grouped.agg(agg_expr.cast(EXACT_DECIMAL_TYPE).alias("value")).select(
            lit(metric).alias("metric"), "*"
        )

    dated_events = web_events.withColumn("date", to_date("ts"))
    return union_by_name(
        aggregate_daily("deal_revenue", deal_uses, "category", F.sum("revenue")),
        aggregate_daily("bookings", appointments, "service", count("*")),
        aggregate_daily(
            "web_events", dated_events, "event_name", count_distinct("event_id")
        ),
    )


def detect_weekday_anomalies(
    series: DataFrame,
    period: Period,
    history_weeks: int = HISTORY_WEEKS,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Score each day in `daily_series` that has `history_weeks` weeks of history. Missing days are filled with 0.

    `expected` is the median for the same weekday over those weeks, and `spread` is the median absolute deviation.
    Unlike a mean, both are robust to an earlier bad load. `score` is the modified z-score, or null when
    `spread` is zero. `alert` is true when the absolute score exceeds `threshold`.
    """
    series_window = Window.partitionBy("metric", "label").orderBy("date")
    fill_until = date_sub(
        coalesce(lead("date").over(series_window), lit(period.end + timedelta(1))), 1
    )
    history = array(
        *(
            lag("value", 7 * week).over(series_window)
            for week in range(history_weeks, 0, -1)
        )
    )
    twice_median_sql = (
        f"{{0}}[{(history_weeks - 1) // 2}] + {{0}}[{history_weeks // 2}]"
    )
    # Keep the medians doubled to defer division until the final step.
    return (
        series.withColumn("until", fill_until)
        .selectExpr("*", "explode(sequence(date, until)) AS day")
        .selectExpr(
            "metric",
            "label",
            "day AS date",
            "if(day = date, coalesce(value, 0), 0) AS value",
        )
        .withColumn("history", history)
        .filter("history[0] IS NOT NULL")
        .withColumn(
            "twice_expected", expr(twice_median_sql.format("sort_array(history)"))
        )
        .withColumn(
            "distances",
            expr(
                "sort_array(transform(history, past -> abs(past + past - twice_expected)))"
            ),
        )
        .selectExpr(
            "metric",
            "label",
            "date",
            "double(value) AS value",
            "double(twice_expected) / 2 AS expected",
            f"double({twice_median_sql.format('distances')}) / 4 AS spread",
            f"try_divide(double(value + value - twice_expected) / 2, {MAD_SCALE_FACTOR}D * spread) AS score",
        )
        .withColumn("alert", coalesce(F.abs("score") > threshold, lit(False)))
    )
