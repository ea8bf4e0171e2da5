"""Predict which customers will be dormant (use no deals) in an upcoming period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from retail_marts.functions.columns import not_null
from retail_marts.models.logistic import fit_logistic
from retail_marts.periods import Period
from retail_marts.sources.paths import materialize

DAYS_IN_52_WEEKS = 364


def dormancy_prediction(
    deal_uses: DataFrame, members: DataFrame, period: Period
) -> DataFrame:
    """Return the dormancy `risk` and actual `dormant` label in `period` for each customer who used a deal before it.

    The model uses only data from before the period. It is trained on two earlier periods of the
    same length: the preceding one and, to capture seasonality, the one a year earlier.
    """
    lags = {period.days, max(period.days, DAYS_IN_52_WEEKS)}
    cutoffs = [period.start - timedelta(days=lag) for lag in (0, *sorted(lags))]
    history_df = materialize(
        _build_customer_histories(deal_uses, members, cutoffs, period.days),
        "purchase-histories",
    )
    is_train = col("cutoff") < period.start
    risk = fit_logistic(
        history_df.filter(is_train),
        _feature_columns(),
        col("dormant").cast("int"),
        lit(1),
    )
    return history_df.filter(~is_train).select(
        "customer_id", "dormant", risk.alias("risk")
    )


def _build_customer_histories(
    deal_uses: DataFrame, members: DataFrame, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time features per customer and cutoff, with a `dormant` label for the next `horizon` days."""
    days_ago = datediff("cutoff", "date")
    activity_df = (
        deal_uses.filter(not_null("customer_id", "date"))
        .select("customer_id", "date")
        .distinct()
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            count_if(days_ago > 0).alias("shopping_days"),
            count_if(days_ago.between(1, 90)).alias("shopping_days_in_quarter"),
            count_if(days_ago.between(1, 180)).alias("shopping_days_in_half_year"),
            (count_if(days_ago.between(1 - horizon, 0)) == 0).alias("dormant"),
        )
        .filter(col("shopping_days") > 0)
    )
    signups_df = members.groupBy("customer_id").agg(
        F.min("signup_date").alias("signup_date")
    )
    days_as_member = greatest(datediff("cutoff", "signup_date"), lit(0))
    return activity_df.join(signups_df, "customer_id", "left").withColumn(
        "days_as_member", days_as_member
    )


def _feature_columns() -> list[Column]:
    """Return log-scaled features for recency, tenure, frequency and expected visits missed since the last one."""
    visits_per_day = col("shopping_days") / (
        col("days_since_first") - col("days_since_last") + 90
    )
    count_columns = (
        "days_since_last",
        "days_since_first",
        "days_as_member",
        "shopping_days",
        "shopping_days_in_quarter",
        "shopping_days_in_half_year",
    )
    return [
        *map(log1p, count_columns),
        log(visits_per_day),
        log1p(visits_per_day * col("days_since_last")),
    ]
