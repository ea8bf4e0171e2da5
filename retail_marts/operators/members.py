"""Member base metrics: size, growth, location and activity.

The member file may contain duplicate IDs. Plain member counts include the duplicates, while
`customer_360` and its downstream metrics first deduplicate to one row per ID.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    when,
)

from retail_marts.functions.columns import as_doubles, month_start, not_null
from retail_marts.functions.display import change_direction, format_percent_change
from retail_marts.functions.frames import run_sql
from retail_marts.functions.ranking import number_rows, top_n
from retail_marts.functions.ratios import (
    percent_change,
    rounded_ratio,
    rounded_ratio_sql,
)
from retail_marts.operators.deals import count_uses_sql
from retail_marts.sources.paths import materialize
from retail_marts.sources.tables import MAX_DECIMAL_PLACES

# Maximum days since the last purchase for a member to count as active, on the member page and in the yearly mart.
ACTIVE_DAYS = 90
YEARLY_ACTIVE_DAYS = 365


def customer_360_sql(members: str, deal_uses: str, uses: str = "count(*)") -> str:
    """Build the `customer_360` query over named relations, keeping revenue as an exact decimal."""
    return f"""
        SELECT customer_id, city, first_purchase, last_purchase,
            coalesce(uses, 0) AS uses, coalesce(revenue, 0) AS total_revenue
        FROM (
            SELECT customer_id, min(city) AS city,
                min(first_purchase) AS first_purchase, max(last_purchase) AS last_purchase
            FROM {members} WHERE customer_id IS NOT NULL GROUP BY customer_id
        )
        LEFT JOIN (
            SELECT customer_id, {uses} AS uses, sum(revenue) AS revenue FROM {deal_uses} GROUP BY customer_id
        ) USING (customer_id)
    """


def customer_360(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """Build one profile per member with city, first and last purchase, deal uses and deal revenue.

    Conflicting rows for a member resolve to the first city in sort order, the earliest first purchase
    and the latest last purchase.
    """
    query = customer_360_sql("{members}", "{deal_uses}", count_uses_sql(deal_uses))
    return run_sql(query, members=members, deal_uses=deal_uses).withColumns(
        as_doubles("total_revenue")
    )


def member_kpis_sql(
    members: str, deal_uses: str, as_of: date, uses: str = "count(*)"
) -> str:
    """Build the `member_kpis` query over named relations, so that it can also define a live view."""
    return f"""
        SELECT members, with_first_purchase, cities, active_90d,
            {rounded_ratio_sql("revenue", "members", 2)} AS mean_revenue,
            {rounded_ratio_sql("uses", "members", 2)} AS mean_uses
        FROM (
            SELECT count(*) AS members, count(first_purchase) AS with_first_purchase, count(DISTINCT city) AS cities,
                count_if(last_purchase >= DATE '{as_of - timedelta(days=ACTIVE_DAYS)}') AS active_90d,
                sum(total_revenue) AS revenue, sum(uses) AS uses
            FROM ({customer_360_sql(members, deal_uses, uses)})
        )
    """


def member_kpis(members: DataFrame, deal_uses: DataFrame, as_of: date) -> DataFrame:
    """Return one row with member and city counts, recent activity and mean spend, including non-buyers."""
    query = member_kpis_sql(
        "{members}", "{deal_uses}", as_of, count_uses_sql(deal_uses)
    )
    return run_sql(query, members=members, deal_uses=deal_uses)


def member_cities(members: DataFrame) -> DataFrame:
    """Return one city per member, resolving conflicts as in `customer_360`."""
    return (
        members.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.min("city").alias("city"))
    )


def revenue_by_city(profiles: DataFrame) -> DataFrame:
    """Rank all home cities by the deal revenue in the `customer_360` profiles."""
    # Row numbering scans its input three times, so materialize the city totals first.
    return number_rows(
        materialize(_city_revenue(profiles), "city-revenue"), "0 - revenue, city"
    )


def top_cities(profiles: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` rows of `revenue_by_city`."""
    return top_n(_city_revenue(profiles), n, desc("revenue"), asc("city"))


def members_by_city(members: DataFrame) -> DataFrame:
    """Count members per non-null city."""
    return (
        members.filter(not_null("city"))
        .groupBy("city")
        .agg(count("*").alias("members"))
    )


def member_activity(
    members: DataFrame, as_of: date, active_days: int = YEARLY_ACTIVE_DAYS
) -> DataFrame:
    """Count members who never purchased, purchased within `active_days` (default one year), or are dormant."""
    status = (
        when(isnull("last_purchase"), "never_active")
        .when(_bought_within(active_days, as_of), "active")
        .otherwise("dormant")
    )
    return members.groupBy(status.alias("status")).agg(count("*").alias("members"))


def member_dormancy(
    members: DataFrame, as_of: date, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count active and dormant members using `active_days` (default 90). Non-buyers count as dormant."""
    status = when(_bought_within(active_days, as_of), "active").otherwise("dormant")
    return members.groupBy(status.alias("status")).agg(count("*").alias("members"))


def new_members_7d(members: DataFrame, as_of: date) -> DataFrame:
    """Return one row comparing signups in the last seven days with the previous seven, labelled for display."""
    change = col("change_pct")
    return (
        members.filter(col("signup_date") > as_of - timedelta(days=14))
        .agg(*_weekly_signups(as_of))
        .withColumn("change_pct", _weekly_change())
        .withColumns(
            {
                "direction": change_direction(change),
                "label": format_percent_change(change),
            }
        )
    )


def member_pulse(members: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the `member_dormancy` and `new_members_7d` metrics, computed in a single scan."""
    active = count_if(_bought_within(ACTIVE_DAYS, as_of))
    counts = members.agg(
        active.alias("active"),
        (count("*") - active).alias("dormant"),
        *_weekly_signups(as_of),
    )
    return counts.withColumn("change_pct", _weekly_change())


def member_signups_monthly(members: DataFrame) -> DataFrame:
    """Count new members per signup month. Months without signups are omitted."""
    signups = members.filter(not_null("signup_date"))
    return signups.groupBy(month_start("signup_date")).agg(
        count("*").alias("new_members")
    )


def member_growth_monthly(members: DataFrame) -> DataFrame:
    """Compute monthly signups, their growth over the previous month with signups, and the running total."""
    month_window = Window.orderBy("month")
    return (
        member_signups_monthly(members)
        .withColumn("previous", lag("new_members").over(month_window))
        .select(
            "month",
            "new_members",
            percent_change("new_members", "previous").alias("growth_pct"),
            F.sum("new_members").over(month_window).alias("cumulative_members"),
        )
    )


def member_reconciliation(members: DataFrame, deal_uses: DataFrame) -> DataFrame:
    """Reconcile the member file with deal uses, returning one row per customer and discrepancy type."""
    member_summary = (
        members.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("member_rows"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    usage_summary = (
        deal_uses.filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("uses"),
            F.min("date").alias("first_use"),
            F.max("date").alias("last_use"),
        )
    )
    member_with_dated_use = "member_rows > 0 AND first_use IS NOT NULL"
    checks = {
        "not_a_member": "member_rows = 0",
        "repeated_member": "member_rows > 1",
        "first_purchase_late": f"{member_with_dated_use} AND (first_purchase IS NULL OR first_purchase > first_use)",
        "last_purchase_stale": f"{member_with_dated_use} AND (last_purchase IS NULL OR last_purchase < last_use)",
    }
    issues = array_compact(
        array(*(when(expr(condition), issue) for issue, condition in checks.items()))
    )
    return (
        member_summary.join(usage_summary, "customer_id", "full")
        .fillna(0, ["member_rows", "uses"])
        .select("customer_id", explode(issues).alias("issue"), "member_rows", "uses")
    )


def _city_revenue(profiles: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by city, casting to the maximum supported decimal scale for exact sums."""
    return (
        profiles.filter(not_null("city"))
        .groupBy("city")
        .agg(
            count_if(col("uses") > 0).alias("customers"),
            F.sum(
                col("total_revenue").cast(f"decimal(30, {MAX_DECIMAL_PLACES})")
            ).alias("revenue"),
        )
        .withColumns(
            {
                "revenue_per_customer": rounded_ratio("revenue", "customers", 2),
                **as_doubles("revenue"),
            }
        )
    )


def _bought_within(days: int, as_of: date) -> Column:
    return col("last_purchase") >= as_of - timedelta(days=days)


def _weekly_signups(as_of: date) -> list[Column]:
    days_ago = datediff(lit(as_of), "signup_date")
    return [
        count_if(days_ago.between(0, 6)).alias("new_7d"),
        count_if(days_ago.between(7, 13)).alias("previous_7d"),
    ]


def _weekly_change() -> Column:
    """Compute the week-over-week percent change in signups. Any increase from zero counts as 100% growth."""
    return (
        when(col("previous_7d") > 0, percent_change("new_7d", "previous_7d"))
        .when(col("new_7d") > 0, 100.0)
        .otherwise(0.0)
    )
