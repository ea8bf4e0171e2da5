"""Daily deal revenue forecast per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from retail_marts.functions.columns import sum_or_zero, sums
from retail_marts.periods import Period

RECENT_WEEKS = 4
WEEKS_PER_YEAR = 52
WEEKDAYS = tuple(
    enumerate(
        ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
    )
)

# Weeks are assigned round-robin to this many groups; a weekday's revenue is the median of the group totals.
WEEK_GROUPS = 5

# The use count at which a category's estimate and the pooled estimate get equal weight.
SHRINKAGE_PRIOR_USES = 2_000

# The seasonal factor is estimated from a single year of data, so it is clamped to this range.
SEASONAL_STEP_LIMITS = (0.5, 2.0)


def revenue_forecast(deal_uses: DataFrame, period: Period) -> DataFrame:
    """Return `forecast` and `actual` revenue for each day of `period` and each category with prior history.

    The model is fit only on data before the period. The forecast is the category's daily mean over the last
    four weeks, times a weekday factor, times a seasonal factor (the revenue ratio between the same weeks a
    year earlier). For small categories, both factors shrink towards the pooled estimate. Outliers are not
    removed, but both factors use medians of multi-day totals, so no single day dominates them.
    """
    categorized_uses = deal_uses.filter(col("category") != "")
    actuals = (
        categorized_uses.filter(col("date").between(period.start, period.end))
        .groupBy("category", "date")
        .agg(F.sum("revenue").cast("double").alias("actual"))
    )
    forecast = (
        col("level") * col("seasonal_step") * get("weekday_factors", weekday("date"))
    )
    return (
        _fit_category_models(
            categorized_uses.filter(col("date") < period.start), period
        )
        .withColumn("date", explode(sequence(lit(period.start), lit(period.end))))
        .join(actuals, ["category", "date"], "left")
        .select("category", "date", "actual", forecast.alias("forecast"))
        .fillna({"actual": 0.0})
    )


def _fit_category_models(history: DataFrame, period: Period) -> DataFrame:
    """Estimate `level`, `seasonal_step` and `weekday_factors` (Monday first) for each category."""
    days_before = datediff(lit(period.start), "date")
    weekly_totals = history.groupBy(
        "category", ceil(days_before / 7).alias("week")
    ).agg(
        count("*").alias("uses"),
        sum_or_zero("revenue").alias("revenue"),
        *(
            sum_or_zero(when(weekday("date") == day, col("revenue"))).alias(name)
            for day, name in WEEKDAYS
        ),
    )
    week = col("week")
    horizon_weeks = min(max(period.days // 7, 1), WEEKS_PER_YEAR)
    in_prior_year_baseline = week.between(
        WEEKS_PER_YEAR + 1, WEEKS_PER_YEAR + RECENT_WEEKS
    )
    in_prior_year_horizon = week.between(
        WEEKS_PER_YEAR + 1 - horizon_weeks, WEEKS_PER_YEAR
    )
    levels = weekly_totals.groupBy("category").agg(
        *sums("uses"),
        sum_or_zero(when(in_prior_year_baseline, col("uses"))).alias("uses_last_year"),
        sum_or_zero(when(week <= RECENT_WEEKS, col("revenue"))).alias("recent"),
        median(when(in_prior_year_baseline, col("revenue"))).alias("recent_last_year"),
        median(when(in_prior_year_horizon, col("revenue"))).alias("ahead_last_year"),
    )
    weekday_cols = [name for _, name in WEEKDAYS]
    weekday_medians = (
        weekly_totals.groupBy("category", week % WEEK_GROUPS)
        .agg(*sums(*weekday_cols))
        .groupBy("category")
        .agg(*(median(name).alias(name) for name in weekday_cols))
        .withColumn("all_days", expr(" + ".join(weekday_cols)))
    )
    seasonal_factor = _smoothed_ratio(
        "ahead_last_year", "recent_last_year", 1, "uses_last_year"
    )
    return levels.join(weekday_medians, "category").select(
        "category",
        (col("recent").cast("double") / (7 * RECENT_WEEKS)).alias("level"),
        _clamp(seasonal_factor, *SEASONAL_STEP_LIMITS).alias("seasonal_step"),
        array(
            *(
                _clamp(_smoothed_ratio(name, "all_days", 7, "uses"), 0, 7)
                for name in weekday_cols
            )
        ).alias("weekday_factors"),
    )


def _smoothed_ratio(
    numerator_col: str, denominator_col: str, scale: float, count_col: str
) -> Column:
    """Return a category's scaled ratio, shrunk towards the pooled ratio; 1 if both are undefined."""

    def scaled_ratio(numerator: Column, denominator: Column) -> Column:
        return when(
            denominator > 0,
            scale * numerator.cast("double") / denominator.cast("double"),
        )

    global_window = Window.partitionBy()
    # Sum as decimals to avoid order-dependent floating-point error.
    totals = (
        F.sum(col(name).cast("decimal(38, 4)")).over(global_window)
        for name in (numerator_col, denominator_col)
    )
    pooled_ratio = coalesce(scaled_ratio(*totals), lit(1.0))
    category_ratio = coalesce(
        scaled_ratio(col(numerator_col), col(denominator_col)), pooled_ratio
    )
    weight = col(count_col) / (col(count_col) + SHRINKAGE_PRIOR_USES)
    return weight * category_ratio + (1 - weight) * pooled_ratio


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
