"""Predict appointment cancellations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, log, when

from retail_marts.functions.columns import not_null, sum_or_zero
from retail_marts.models.logistic import fit_logistic
from retail_marts.operators.appointments import is_cancelled
from retail_marts.sources.paths import materialize

# Pseudo-counts that smooth per-service and per-customer cancellation rates toward the overall rate.
SERVICE_PRIOR_BOOKINGS = 30
CUSTOMER_PRIOR_BOOKINGS = 5


def cancellation_prediction(appointments_df: DataFrame, cutoff: date) -> DataFrame:
    """Return bookings, cancellations and cancellation `risk` per customer, date and service, on or after `cutoff`.

    The model is trained only on bookings before the cutoff. Its features are the service and customer
    cancellation rates, whether the booking is anonymous, and the weekday. Bookings are not deduplicated;
    those with an unknown outcome are excluded.
    """
    counts_df = materialize(
        appointments_df.filter(not_null("date") & is_cancelled().isNotNull())
        .groupBy("customer_id", "date", "service")
        .agg(
            F.count("*").alias("bookings"),
            count_if(is_cancelled()).alias("cancellations"),
        ),
        "bookings",
    )
    is_train = col("date") < cutoff
    train_counts = {
        name: when(is_train, col(name)).otherwise(0)
        for name in ("bookings", "cancellations")
    }
    n_bookings, n_cancellations = counts_df.agg(
        *map(sum_or_zero, train_counts.values())
    ).first()
    overall_rate = (n_cancellations + 1) / (n_bookings + 2)

    def smoothed_log_odds(prefix: str, prior_bookings: int) -> Column:
        # Leave-one-out encoding: exclude each training row's own counts to avoid target leakage.
        other_counts = {
            name: col(f"{prefix}_{name}") - count
            for name, count in train_counts.items()
        }
        rate = (other_counts["cancellations"] + prior_bookings * overall_rate) / (
            other_counts["bookings"] + prior_bookings
        )
        return log(rate / (1 - rate))

    service_totals_df = counts_df.groupBy(col("service").alias("recorded_service")).agg(
        *(F.sum(count).alias(f"service_{name}") for name, count in train_counts.items())
    )
    # Aggregation limits skew: even the house card has at most one row per day and service.
    customer_window = Window.partitionBy("customer_id")
    history_df = counts_df.withColumns(
        {
            f"customer_{name}": F.sum(count).over(customer_window)
            for name, count in train_counts.items()
        }
    )
    join_condition = col("service").eqNullSafe(col("recorded_service"))
    history_df = materialize(
        history_df.join(service_totals_df, join_condition), "booking-records"
    )

    is_anonymous = isnull("customer_id")
    features = [
        smoothed_log_odds("service", SERVICE_PRIOR_BOOKINGS),
        when(is_anonymous, 0.0).otherwise(
            smoothed_log_odds("customer", CUSTOMER_PRIOR_BOOKINGS)
        ),
        is_anonymous,
        *(F.weekday("date") == weekday for weekday in range(6)),
    ]
    risk = fit_logistic(
        history_df.filter(is_train),
        features,
        train_counts["cancellations"],
        train_counts["bookings"],
    )
    return history_df.filter(~is_train).select(*counts_df.columns, risk.alias("risk"))
