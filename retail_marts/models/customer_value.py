"""Predict each customer's deal revenue for an upcoming period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from retail_marts.functions.columns import as_doubles, not_null, sum_or_zero
from retail_marts.models.dormancy import DAYS_IN_52_WEEKS
from retail_marts.periods import Period
from retail_marts.sources.paths import materialize

HALF_LIVES = (30, 90, 365)
# Error grows with a customer's use count, so squared errors are progressively downweighted above roughly this
# many uses. This also stops a shared card with a third of all uses from dominating the fit.
PRIOR_USES = 20

_VISITS_PER_DAY = "(visits / (days_since_first - days_since_last + 90))"
# Logistic decay from 1 to 0, with its midpoint at three typical visit intervals of inactivity.
_ACTIVE_PROBABILITY = (
    f"(1 / (1 + exp(least({_VISITS_PER_DAY} * days_since_last - 3, 50))))"
)
FEATURES = (
    "1",
    *(
        f"{measure}_{half_life}"
        for measure in ("revenue", "visits")
        for half_life in HALF_LIVES
    ),
    "revenue / (days_since_first + 90)",
    "revenue / (visits + 1) * visits_90",
    f"{_VISITS_PER_DAY} * {_ACTIVE_PROBABILITY}",
    f"revenue / (visits + 1) * {_VISITS_PER_DAY} * {_ACTIVE_PROBABILITY}",
    f"basket_revenue / (visits + 1) * {_VISITS_PER_DAY} * {_ACTIVE_PROBABILITY}",
)


def customer_value_prediction(deal_uses: DataFrame, period: Period) -> DataFrame:
    """Return `predicted`, `actual` and `previous` revenue for each customer who used a deal before `period`.

    `predicted` and `actual` cover the period; `previous` covers the same number of days just before it.
    The model is a weighted linear regression on `FEATURES` and uses only data from before the period.
    It is trained on two earlier periods of the same length: the preceding one and, to capture
    seasonality, the one a year earlier.
    """
    lags = {period.days, max(period.days, DAYS_IN_52_WEEKS)}
    cutoffs = [period.start - timedelta(days=lag) for lag in (0, *sorted(lags))]
    history_df = materialize(
        _build_customer_histories(deal_uses, cutoffs, period.days), "spending-histories"
    )
    is_train = col("cutoff") < period.start
    coefficients = _fit_least_squares(
        history_df.filter(is_train),
        FEATURES,
        "actual",
        f"1 / (1 + uses / {PRIOR_USES})",
    )
    estimate = expr(
        " + ".join(
            f"{coef!r}D * ({term})"
            for coef, term in zip(coefficients, FEATURES, strict=True)
        )
    )
    predicted = F.round(greatest(estimate, lit(0.0)), 2)
    return history_df.filter(~is_train).select(
        "customer_id", "previous", "actual", predicted.alias("predicted")
    )


def _build_customer_histories(
    deal_uses: DataFrame, cutoffs: Sequence[date], horizon: int
) -> DataFrame:
    """Build point-in-time features per customer and cutoff, with the `actual` revenue of the next `horizon` days."""
    days_ago = datediff("cutoff", "date")
    revenue = col("revenue")

    def sum_before_cutoff(value: Column) -> Column:
        return F.sum(when(days_ago > 0, value))

    decayed_sums = [
        sum_before_cutoff(value * F.pow(0.5, days_ago / half_life)).alias(
            f"{measure}_{half_life}"
        )
        for measure, value in (("revenue", revenue), ("visits", lit(1)))
        for half_life in HALF_LIVES
    ]
    return (
        deal_uses.filter(not_null("customer_id", "date"))
        .groupBy("customer_id", "date")
        .agg(count("*").alias("uses"), sum_or_zero("revenue").alias("revenue"))
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("days_since_last"),
            F.max(days_ago).alias("days_since_first"),
            count_if(days_ago > 0).alias("visits"),
            sum_before_cutoff(col("uses")).alias("uses"),
            sum_before_cutoff(revenue).alias("revenue"),
            sum_before_cutoff(revenue.cast("double") / col("uses")).alias(
                "basket_revenue"
            ),
            *decayed_sums,
            sum_or_zero(when(days_ago.between(1, horizon), revenue)).alias("previous"),
            sum_or_zero(when(days_ago.between(1 - horizon, 0), revenue)).alias(
                "actual"
            ),
        )
        .filter(col("visits") > 0)
        .withColumns(as_doubles("revenue", "previous", "actual"))
    )


def _fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str, row_scale: str
) -> list[float]:
    """Return least-squares coefficients for the scaled rows, or zeros if there are none. Only the Gram matrix is collected."""
    terms = [*features, target]
    scaled_df = train_df.selectExpr(
        f"array({', '.join(f'double({term}) * {row_scale}' for term in terms)}) AS terms"
    )
    product_sums = (F.sum(col("term") * col("terms")[i]) for i in range(len(terms)))
    gram_df = (
        scaled_df.selectExpr("posexplode(terms) AS (position, term)", "terms")
        .groupBy("position")
        .agg(*product_sums)
    )
    gram = np.zeros((len(terms), len(terms)))
    for position, *sums in gram_df.collect():
        gram[position] = sums
    norms = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))[:-1]
    # A small ridge penalty keeps the solution finite with few customers or collinear features.
    correlations = gram[:-1, :-1] / np.outer(norms, norms) + 1e-4 * np.eye(
        len(features)
    )
    coefficients = np.linalg.solve(correlations, gram[:-1, -1] / norms) / norms
    # Round off floating-point noise from the summation order across tasks, so predictions are reproducible.
    return [float(f"{coef:.7g}") for coef in coefficients]
