"""Newsletter metrics. Rates are percentages of emails sent, rounded half-even to one decimal place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from retail_marts.functions.columns import as_doubles, not_null, sum_or_zero, sums
from retail_marts.functions.frames import union_by_name
from retail_marts.functions.ranking import top_n
from retail_marts.functions.ratios import (
    percent,
    rounded_percent,
    rounded_ratio,
    row_rate_sql,
)

# Maps each rate column to its numerator column.
RATES = {
    "open_rate": "opens",
    "click_rate": "clicks",
    "bounce_rate": "bounces",
    "unsubscribe_rate": "unsubscribers",
}


def newsletter_rates(newsletters: DataFrame) -> DataFrame:
    """Return each mailing with its open, click, bounce and unsubscribe rates."""
    rates = (
        expr(row_rate_sql(count, "sent", 1, half_even=True)).alias(rate)
        for rate, count in RATES.items()
    )
    return newsletters.select("date", "campaign", "sent", *RATES.values(), *rates)


def newsletter_overview(newsletters: DataFrame) -> DataFrame:
    """Return an overview of all mailings, newest first."""
    return (
        newsletter_rates(newsletters).select(
            "date",
            "campaign",
            "sent",
            "opens",
            "clicks",
            "open_rate",
            "click_rate",
            "unsubscribers",
        )
        # Salt the sort with the partition ID to spread skewed keys, such as blank rows, across tasks.
        .orderBy(desc("date"), asc_nulls_last("campaign"), spark_partition_id())
    )


def newsletter_kpis(newsletters: DataFrame) -> DataFrame:
    """Return one row with the overall open rate, weighted by emails sent (unlike `newsletter_summary`)."""
    totals = newsletters.agg(*sums("opens", "sent"))
    return totals.select(
        rounded_percent("opens", "sent", 1, half_even=True).alias("open_rate")
    )


def newsletter_summary(newsletters: DataFrame) -> DataFrame:
    """Return one row with the unweighted means of the rounded open and click rates, plus total sent and clicks."""
    means = (
        rounded_ratio(
            f"sum(CAST({rate} AS DECIMAL(20, 1)))", f"count({rate})", 1, half_even=True
        ).alias(f"mean_{rate}")
        for rate in ("open_rate", "click_rate")
    )
    totals = (sum_or_zero(count).alias(count) for count in ("sent", "clicks"))
    return newsletter_rates(newsletters).agg(*means, *totals)


def best_newsletters(newsletters: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` mailings with the highest open rate."""
    return _rank_by_open_rate(newsletters, n, highest_first=True)


def worst_newsletters(newsletters: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` mailings with the lowest open rate. Null rates are unknown, so they sort last."""
    return _rank_by_open_rate(newsletters, n, highest_first=False)


def newsletter_best_worst(newsletters: DataFrame, n: int = 5) -> DataFrame:
    """Union the `n` best and `n` worst mailings, labelled by `ranking`."""
    return union_by_name(
        best_newsletters(newsletters, n).select(lit("best").alias("ranking"), "*"),
        worst_newsletters(newsletters, n).select(lit("worst").alias("ranking"), "*"),
    )


def newsletter_revenue_lift(
    newsletters: DataFrame, deal_uses: DataFrame, days: int = 7
) -> DataFrame:
    """Compare deal revenue and distinct buyers in the `days` days from each mailing with the `days` days before.

    The metrics depend only on the mailing date, so they are pre-aggregated per calendar day, which
    avoids joining individual deal uses to mailings.
    """
    mailings = (
        newsletters.filter(not_null("date")).select("date", "campaign").distinct()
    )
    metric_columns = [
        "revenue_before",
        "revenue_after",
        "buyers_before",
        "buyers_after",
    ]
    return mailings.join(_before_after_totals(deal_uses, days), "date", "left").fillna(
        0, metric_columns
    )


def _rank_by_open_rate(
    newsletters: DataFrame, n: int, *, highest_first: bool
) -> DataFrame:
    rate_order = desc("open_rate") if highest_first else asc_nulls_last("open_rate")
    tie_breakers = (desc("date"), asc_nulls_last("campaign"), desc("click_rate"))
    ranked = top_n(newsletter_rates(newsletters), n, rate_order, *tie_breakers)
    return ranked.select("position", "campaign", "open_rate", "click_rate")


def _before_after_totals(deal_uses: DataFrame, days: int) -> DataFrame:
    """Aggregate revenue and buyers over the `days`-day windows before and starting on each date near a deal use.

    A buyer is counted only on their first purchase day in a window, when the previous purchase
    predates the window start. Daily buyer counts grouped by days since the previous purchase
    therefore sum to an exact distinct count per window.
    """
    previous_purchase_date = lag("date").over(
        Window.partitionBy("customer_id").orderBy("date")
    )
    daily_totals = (
        deal_uses.filter(not_null("date"))
        .groupBy("customer_id", "date")
        .agg(*sums("revenue"))
        .withColumn(
            "days_away", least(datediff("date", previous_purchase_date), lit(days))
        )
        .groupBy("date", "days_away")
        .agg(F.count("customer_id").alias("buyers"), *sums("revenue"))
    )
    offset = col("days_after_mailing")
    is_first_in_window = pmod(offset, days) < col("days_away")
    period_filters = {"before": offset < 0, "after": offset >= 0}
    lift = when(
        col("revenue_before") > 0,
        percent("revenue_after - revenue_before", "revenue_before"),
    )
    return (
        daily_totals.withColumn(
            "days_after_mailing", explode(sequence(lit(-days), lit(days - 1)))
        )
        .withColumn("buyers", when(is_first_in_window, col("buyers")))
        .groupBy(date_sub("date", offset).alias("date"))
        .agg(
            *(
                sum_or_zero(when(in_period, col(metric))).alias(f"{metric}_{period}")
                for metric in ("revenue", "buyers")
                for period, in_period in period_filters.items()
            )
        )
        .withColumns(
            {"lift_pct": lift, **as_doubles("revenue_before", "revenue_after")}
        )
    )
