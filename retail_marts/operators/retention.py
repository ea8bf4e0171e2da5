"""Customer retention metrics. Each deal use counts as one purchase; uses with a null customer ID are anonymous."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    get,
    lag,
    last_day,
    lead,
    lit,
    months_between,
    product,
    sequence,
    sort_array,
    stack,
    trunc,
    when,
)

from retail_marts.functions.columns import (
    as_doubles,
    month_start,
    not_null,
    sum_or_zero,
    sums,
)
from retail_marts.functions.frames import combine_single_rows, union_by_name
from retail_marts.functions.ratios import percent, rounded_percent
from retail_marts.operators.appointments import appointments_monthly
from retail_marts.operators.deals import count_uses_sql
from retail_marts.operators.members import ACTIVE_DAYS, member_signups_monthly
from retail_marts.periods import Period

BRIDGE_COMPONENTS = ("first_time", "won_back", "lost", "growth", "decline", "anonymous")


def customer_behaviour(deal_uses: DataFrame) -> DataFrame:
    """Return one row with the counts of unique, one-time and returning customers."""
    return (
        deal_uses.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(expr(count_uses_sql(deal_uses)).alias("uses"))
        .agg(
            count("*").alias("unique_customers"),
            count_if(col("uses") == 1).alias("one_time"),
            count_if(col("uses") > 1).alias("returning"),
        )
    )


def customer_types(deal_uses: DataFrame) -> DataFrame:
    """Unpivot `customer_behaviour` into one row per customer type."""
    return (
        customer_behaviour(deal_uses)
        .unpivot(
            "unique_customers", ["one_time", "returning"], "customer_type", "customers"
        )
        .select("customer_type", "customers", "unique_customers")
    )


def retention_ratio(deal_uses: DataFrame) -> DataFrame:
    """Return one row with the percentage of customers who purchased more than once."""
    return customer_behaviour(deal_uses).select(
        "unique_customers",
        col("returning").alias("returning_customers"),
        rounded_percent("returning", "unique_customers", 1, half_even=True).alias(
            "retention_pct"
        ),
    )


def latest_month(monthly: DataFrame) -> DataFrame:
    """Return the row with the latest non-null month, which may be in the future."""
    return monthly.filter(not_null("month")).orderBy(desc("month")).limit(1)


def retention_report(
    deal_uses: DataFrame, members: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Return one row with the retention ratio, plus signups and bookings, each for its latest month with data."""
    return combine_single_rows(
        retention_ratio(deal_uses),
        latest_month(member_signups_monthly(members)).withColumnRenamed(
            "month", "signup_month"
        ),
        latest_month(appointments_monthly(appointments)).withColumnRenamed(
            "month", "booking_month"
        ),
    )


def cohort_retention_matrix(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """Compute the members who used a deal, and their revenue, per monthly signup cohort and month offset."""
    cohorts = (
        members.filter(not_null("customer_id", "signup_date"))
        .groupBy("customer_id")
        .agg(trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        deal_uses.filter(not_null("customer_id", "date"))
        .groupBy("customer_id", month_start("date"))
        .agg(*sums("revenue"))
        .join(cohorts, "customer_id")
        .filter(col("month") >= col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_members"), sum_or_zero("revenue").alias("revenue")
        )
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("month_offset"),
            "cohort_size",
            "active_members",
            percent("active_members", "cohort_size").alias("retention_pct"),
            col("revenue").cast("double"),
        )
    )


def customer_status_history(
    deal_uses: DataFrame, period: Period, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count active and dormant customers at each month end in `period`, along with their status transitions.

    Avoids a cross join of customers and month ends. Each month in which a customer purchases yields at
    most one activation and one later lapse, and the status counts are running totals of those transitions.
    """
    if active_days < 30:
        raise ValueError(
            "a purchase must keep a customer active until the end of its month: active_days < 30"
        )
    flows = ("new_customers", "reactivated", "lapsed")
    month_starts = sequence(
        lit(period.start.replace(day=1)), lit(period.end), expr("INTERVAL 1 MONTH")
    )
    calendar = deal_uses.sparkSession.range(1).select(
        explode(month_starts).alias("month")
    )

    running_totals = {flow: F.sum(flow).over(Window.orderBy("month")) for flow in flows}
    dormant = running_totals["lapsed"] - running_totals["reactivated"]
    return (
        union_by_name(_status_changes(deal_uses, active_days), calendar)
        .groupBy("month")
        .agg(*(count_if(col("flow") == flow).alias(flow) for flow in flows))
        .withColumns(
            {"active": running_totals["new_customers"] - dormant, "dormant": dormant}
        )
        .filter(col("month").between(period.start.replace(day=1), period.end))
        .select(last_day("month").alias("month_end"), "active", "dormant", *flows)
    )


def _status_changes(deal_uses: DataFrame, active_days: int) -> DataFrame:
    """Return one (`month`, `flow`) row for each change in a customer's status since the previous month end."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    lapse_month = col("lapses_in")
    previous_lapse = lag(lapse_month).over(customer_window)
    next_purchase = lead(month).over(customer_window)
    activation = when(previous_lapse.isNull(), "new_customers").when(
        previous_lapse < month, "reactivated"
    )
    lapse = when(next_purchase.isNull() | (next_purchase > lapse_month), "lapsed")
    return (
        deal_uses.filter(not_null("customer_id", "date"))
        .groupBy("customer_id", month_start("date"))
        .agg(
            trunc(date_add(F.max("date"), active_days + 1), "month").alias("lapses_in")
        )
        .withColumns({"arrival": activation, "lapse": lapse})
        .select(
            stack(lit(2), month, "arrival", lapse_month, "lapse").alias("month", "flow")
        )
        .filter(not_null("flow"))
    )


def revenue_bridge(deal_uses: DataFrame) -> DataFrame:
    """Break down the month-over-month change from `previous_revenue` to `revenue` by customer category.

    Customers are `first_time`, `won_back` after a month without a deal use, or `lost`. Retained customers
    contribute `growth` or `decline`, and uses with a null customer ID are `anonymous`. Every month from the
    first to the last dated use has a row. Each customer's window partition has at most one row per month.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    customer_months = (
        deal_uses.filter(not_null("date"))
        .groupBy("customer_id", month_start("date"))
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumns(
            {
                "last_seen": lag("month").over(customer_window),
                "last_revenue": lag("revenue").over(customer_window),
            }
        )
        .withColumn(
            "returns",
            lead("month").over(customer_window).eqNullSafe(add_months(month, 1)),
        )
        .withColumn(
            "change",
            expr("revenue - if(last_seen = add_months(month, -1), last_revenue, 0)"),
        )
    )
    # Each customer-month contributes a change to its own month and, unless the customer is retained, a loss to the next.
    current_month_sql = """struct(month, revenue, change, CASE WHEN customer_id IS NULL THEN 'anonymous'
        WHEN last_seen IS NULL THEN 'first_time' WHEN last_seen < add_months(month, -1) THEN 'won_back'
        WHEN change > 0 THEN 'growth' ELSE 'decline' END AS cause)"""
    next_month_sql = """struct(add_months(month, 1) AS month, NULL AS revenue, if(returns, 0, -revenue) AS change,
        if(customer_id IS NULL, 'anonymous', 'lost') AS cause)"""
    cause_totals = (
        F.sum(when(col("cause") == cause, col("change"))).alias(cause)
        for cause in BRIDGE_COMPONENTS
    )
    changes = customer_months.selectExpr(
        f"inline(array({current_month_sql}, {next_month_sql}))"
    )
    monthly_totals = changes.groupBy("month").agg(*cause_totals, *sums("revenue"))

    # Fill missing months with zeros. The final row falls after the last deal use; its null `until` drops it.
    month_window = Window.orderBy("month")
    amount_columns = (*BRIDGE_COMPONENTS, "revenue")
    return (
        monthly_totals.withColumn(
            "until", add_months(lead("month").over(month_window), -1)
        )
        .withColumn("shown", explode(expr("sequence(month, until, INTERVAL 1 MONTH)")))
        .selectExpr(
            "shown AS month",
            *(
                f"coalesce(if(shown = month, {name}, 0), 0) AS {name}"
                for name in amount_columns
            ),
        )
        .select(
            "month",
            lag("revenue", 1, 0).over(month_window).alias("previous_revenue"),
            *amount_columns,
        )
        .withColumns(as_doubles("previous_revenue", *amount_columns))
    )


def repeat_purchase_curve(
    deal_uses: DataFrame, customer_segments: DataFrame, as_of: date
) -> DataFrame:
    """Estimate per segment the share of first-time customers who have not returned after `days` days (Kaplan-Meier).

    The return event is a customer's second distinct purchase date. Customers without one by `as_of` are
    `censored`: at risk until then, but not counted as churned. A customer in multiple segments is assigned the
    first in sort order. Dates per customer and durations per segment are bounded by the number of calendar days.
    """
    purchases = deal_uses.filter(
        not_null("customer_id") & (col("date") <= as_of)
    ).select("customer_id", "date")
    purchase_dates = purchases.groupBy("customer_id").agg(
        sort_array(collect_set("date")).alias("dates")
    )
    segments = customer_segments.groupBy("customer_id").agg(
        F.min("segment").alias("segment")
    )
    second_date = get("dates", 1)
    duration_window = Window.partitionBy("segment").orderBy("days")
    at_risk_window = duration_window.rowsBetween(0, Window.unboundedFollowing)
    return (
        purchase_dates.join(segments, "customer_id", "left")
        .groupBy(
            "segment",
            datediff(coalesce(second_date, lit(as_of)), get("dates", 0)).alias("days"),
        )
        .agg(
            count(second_date).alias("returned"),
            count_if(second_date.isNull()).alias("censored"),
        )
        .withColumn(
            "at_risk", F.sum(col("returned") + col("censored")).over(at_risk_window)
        )
        .withColumn(
            "not_returned_share",
            product(1 - col("returned") / col("at_risk")).over(duration_window),
        )
        .select(
            "segment", "days", "at_risk", "returned", "censored", "not_returned_share"
        )
    )
