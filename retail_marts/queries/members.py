"""Queries for member metrics and customer retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import members, retention
from retail_marts.periods import Period
from retail_marts.queries.defaults import LAST_TWO_YEARS, TODAY
from retail_marts.queries.shared_sql import (
    change_label,
    trend_direction,
    month,
    percent_half_even,
    rounded,
)
from retail_marts.sources.tables import read_table, read_tables


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member with their city, purchase dates, deal uses and total revenue."""
    return members.customer_360(**read_tables(spark, data_dir, "members", "deal_uses"))


CUSTOMER_360_SQL = """
SELECT customer_id, min(city) AS city, min(first_purchase) AS first_purchase, max(last_purchase) AS last_purchase,
    (SELECT count(*) FROM deal_uses u WHERE u.customer_id = m.customer_id) AS uses,
    (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM deal_uses u WHERE u.customer_id = m.customer_id) AS total_revenue
FROM members m WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by total member revenue."""
    return members.revenue_by_city(customer_360(spark, data_dir))


REVENUE_BY_CITY_SQL = f"""
WITH cities AS (
    SELECT city, count(*) FILTER (uses > 0) AS customers, sum(total_revenue::DECIMAL(28, 2)) AS total
    FROM ({CUSTOMER_360_SQL}) WHERE city IS NOT NULL GROUP BY city
)
SELECT city, customers, total::DOUBLE AS revenue, {rounded("total", "customers", 2)} AS revenue_per_customer,
    row_number() OVER (ORDER BY total DESC, city) AS position
FROM cities
"""


def top_cities(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` cities by revenue for the home page's bar chart."""
    return members.top_cities(customer_360(spark, data_dir), n)


TOP_CITIES_SQL = f"""
SELECT position::INT AS position, * EXCLUDE (position) FROM ({REVENUE_BY_CITY_SQL}) WHERE position <= 10
"""


def member_kpis(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Return the member page KPIs: member and city counts, activity and average spend."""
    return members.member_kpis(
        **read_tables(spark, data_dir, "members", "deal_uses"), as_of=as_of
    )


MEMBER_KPIS_SQL = f"""
SELECT count(*) AS members, count(first_purchase) AS with_first_purchase, count(DISTINCT city) AS cities,
    count(*) FILTER (last_purchase >= DATE '2025-04-01') AS active_90d,
    {rounded("sum(total_revenue::DECIMAL(28, 2))", "count(*)", 2)} AS mean_revenue,
    {rounded("sum(uses)", "count(*)", 2)} AS mean_uses
FROM ({CUSTOMER_360_SQL})
"""


def member_activity(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Count members by status: active (purchased in the last year), dormant or never active."""
    return members.member_activity(read_table(spark, data_dir, "members"), as_of)


MEMBER_ACTIVITY_SQL = """
SELECT CASE WHEN last_purchase IS NULL THEN 'never_active'
    WHEN DATE '2025-06-30' - last_purchase <= 365 THEN 'active' ELSE 'dormant' END AS status, count(*) AS members
FROM members GROUP BY 1
"""


def member_dormancy(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Count members with and without a purchase in the last 90 days for the member page's donut chart."""
    return members.member_dormancy(read_table(spark, data_dir, "members"), as_of)


MEMBER_DORMANCY_SQL = """
SELECT if(last_purchase >= DATE '2025-04-01', 'active', 'dormant') AS status, count(*) AS members
FROM members GROUP BY 1
"""


def member_pulse(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Return the member metrics that change daily: 90-day active and dormant counts, and 7-day signups."""
    return members.member_pulse(read_table(spark, data_dir, "members"), as_of)


MEMBER_PULSE_SQL = f"""
WITH counts AS (
    SELECT count(*) FILTER (last_purchase >= DATE '2025-04-01') AS active,
        count(*) FILTER (last_purchase IS NULL OR last_purchase < DATE '2025-04-01') AS dormant,
        count(*) FILTER (signup_date BETWEEN DATE '2025-06-24' AND DATE '2025-06-30') AS new_7d,
        count(*) FILTER (signup_date BETWEEN DATE '2025-06-17' AND DATE '2025-06-23') AS previous_7d
    FROM members
)
SELECT *, coalesce({percent_half_even("new_7d - previous_7d", "previous_7d")}, if(new_7d > 0, 100, 0)) AS change_pct
FROM counts
"""


def new_members_7d(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return 7-day signups and their week-over-week trend for the signup KPI card."""
    return members.new_members_7d(read_table(spark, data_dir, "members"), as_of)


NEW_MEMBERS_7D_SQL = f"""
SELECT new_7d, previous_7d, change_pct, {trend_direction("change_pct")} AS direction, {change_label("change_pct")} AS label
FROM ({MEMBER_PULSE_SQL})
"""


def member_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly signups with their month-over-month growth and running total."""
    return members.member_growth_monthly(read_table(spark, data_dir, "members"))


MEMBER_GROWTH_MONTHLY_SQL = f"""
WITH months AS (
    SELECT {month("signup_date")} AS month, count(*) AS new_members
    FROM members WHERE signup_date IS NOT NULL GROUP BY 1
)
SELECT month, new_members, {percent_half_even("new_members - base", "base")} AS growth_pct,
    (sum(new_members) OVER (ORDER BY month))::BIGINT AS cumulative_members
FROM (SELECT *, lag(new_members) OVER (ORDER BY month) AS base FROM months)
"""


def members_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the members live."""
    return members.members_by_city(read_table(spark, data_dir, "members"))


MEMBERS_BY_CITY_SQL = (
    "SELECT city, count(*) AS members FROM members WHERE city IS NOT NULL GROUP BY city"
)


def member_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose member record is missing, duplicated or inconsistent with their deal uses."""
    return members.member_reconciliation(
        **read_tables(spark, data_dir, "members", "deal_uses")
    )


MEMBER_RECONCILIATION_SQL = f"""
WITH issues AS (
    SELECT customer_id, 'not_a_member' AS issue FROM deal_uses ANTI JOIN members USING (customer_id)
    UNION SELECT customer_id, 'repeated_member' FROM members GROUP BY customer_id HAVING count(*) > 1
    UNION SELECT customer_id, 'first_purchase_late' FROM deal_uses JOIN ({CUSTOMER_360_SQL}) USING (customer_id)
        WHERE date < coalesce(first_purchase, DATE 'infinity')
    UNION SELECT customer_id, 'last_purchase_stale' FROM deal_uses JOIN ({CUSTOMER_360_SQL}) USING (customer_id)
        WHERE date > coalesce(last_purchase, DATE '-infinity')
)
SELECT *, (SELECT count(*) FROM members m WHERE m.customer_id = issues.customer_id) AS member_rows,
    (SELECT count(*) FROM deal_uses u WHERE u.customer_id = issues.customer_id) AS uses
FROM issues WHERE customer_id IS NOT NULL
"""

_CUSTOMERS = "SELECT count(*) AS uses FROM deal_uses WHERE customer_id IS NOT NULL GROUP BY customer_id"


def customer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count one-time and returning customers."""
    return retention.customer_types(read_table(spark, data_dir, "deal_uses"))


CUSTOMER_TYPES_SQL = f"""
WITH buyers AS ({_CUSTOMERS})
SELECT 'one_time' AS customer_type, count(*) FILTER (uses = 1) AS customers, count(*) AS unique_customers FROM buyers
UNION ALL SELECT 'returning', count(*) FILTER (uses > 1), count(*) FROM buyers
"""


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer retention rate with the latest month's signups and bookings."""
    return retention.retention_report(
        **read_tables(spark, data_dir, "deal_uses", "members", "appointments")
    )


RETENTION_REPORT_SQL = f"""
WITH buyers AS (
    SELECT count(*) AS unique_customers, count(*) FILTER (uses > 1) AS returning_customers FROM ({_CUSTOMERS})
),
signups AS (SELECT {month("signup_date")} AS month, count(*) AS n FROM members GROUP BY 1),
booked AS (SELECT {month("date")} AS month, count(*) AS n FROM appointments GROUP BY 1)
SELECT *, {percent_half_even("returning_customers", "unique_customers")} AS retention_pct,
    (SELECT max(month) FROM signups) AS signup_month, (SELECT arg_max(n, month) FROM signups) AS new_members,
    (SELECT max(month) FROM booked) AS booking_month, (SELECT arg_max(n, month) FROM booked) AS bookings
FROM buyers
"""


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deal usage retention by monthly signup cohort and months since signup."""
    return retention.cohort_retention_matrix(
        **read_tables(spark, data_dir, "members", "deal_uses")
    )


COHORT_RETENTION_MATRIX_SQL = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, {month("min(signup_date)")} AS cohort_month FROM members
        WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY customer_id
    )
)
SELECT cohort_month, date_diff('month', cohort_month, {month("date")})::INT AS month_offset, cohort_size,
    count(DISTINCT customer_id) AS active_members, 100 * count(DISTINCT customer_id) / cohort_size AS retention_pct,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM deal_uses JOIN cohorts USING (customer_id) WHERE date >= cohort_month GROUP BY 1, 2, 3
"""


def customer_status_history(
    spark: SparkSession, data_dir: str, period: Period = LAST_TWO_YEARS
) -> DataFrame:
    """Return month-end snapshots of 90-day active and dormant customer counts, with status transitions."""
    return retention.customer_status_history(
        read_table(spark, data_dir, "deal_uses"), period
    )


CUSTOMER_STATUS_HISTORY_SQL = """
WITH month_ends AS (
    SELECT last_day(first_day::DATE) AS month_end, first_day::DATE - 1 AS previous_end
    FROM generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(first_day)
),
states AS (
    SELECT month_end, month_end - max(date) <= 90 AS is_active,
        previous_end - max(date) FILTER (date <= previous_end) <= 90 AS was_active
    FROM month_ends LEFT JOIN deal_uses ON date <= month_end AND customer_id IS NOT NULL
    GROUP BY month_end, previous_end, customer_id
)
SELECT month_end, count(*) FILTER (is_active) AS active, count(*) FILTER (NOT is_active) AS dormant,
    count(is_active) - count(was_active) AS new_customers,
    count(*) FILTER (is_active AND NOT was_active) AS reactivated,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states GROUP BY month_end
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue change into new, reactivated, churned, expansion, contraction and anonymous revenue."""
    return retention.revenue_bridge(read_table(spark, data_dir, "deal_uses"))


REVENUE_BRIDGE_SQL = f"""
WITH stays AS (
    SELECT customer_id, {month("date")} AS month, coalesce(sum(revenue), 0) AS amount,
        month = min(month) OVER (PARTITION BY customer_id) AS is_first
    FROM deal_uses WHERE date IS NOT NULL GROUP BY 1, 2
),
steps AS (
    SELECT coalesce(this.month, last.month + INTERVAL 1 MONTH) AS month, this.amount AS now, last.amount AS before,
        coalesce(this.amount, 0) - coalesce(last.amount, 0) AS change,
        CASE WHEN coalesce(this.customer_id, last.customer_id) IS NULL THEN 'anonymous'
            WHEN this.month IS NULL THEN 'lost' WHEN this.is_first THEN 'first_time'
            WHEN last.month IS NULL THEN 'won_back' WHEN change > 0 THEN 'growth' ELSE 'decline' END AS cause
    FROM stays this FULL JOIN stays last
        ON this.customer_id IS NOT DISTINCT FROM last.customer_id AND this.month = last.month + INTERVAL 1 MONTH
)
SELECT month::DATE AS month, coalesce(sum(before), 0)::DOUBLE AS previous_revenue,
    {", ".join(f"coalesce(sum(change) FILTER (cause = '{c}'), 0)::DOUBLE AS {c}" for c in retention.BRIDGE_COMPONENTS)},
    coalesce(sum(now), 0)::DOUBLE AS revenue
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM stays)
LEFT JOIN steps USING (month) GROUP BY 1
"""


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Estimate time to second purchase by segment (Kaplan-Meier), censoring customers who have not yet returned."""
    tables = read_tables(spark, data_dir, "deal_uses", "customer_segments")
    return retention.repeat_purchase_curve(**tables, as_of=as_of)


REPEAT_PURCHASE_CURVE_SQL = f"""
WITH customers AS (
    SELECT (SELECT min(segment) FROM customer_segments s WHERE s.customer_id = u.customer_id) AS segment,
        list_sort(list(DISTINCT date)) AS dates
    FROM deal_uses u WHERE customer_id IS NOT NULL AND date <= DATE '{TODAY}' GROUP BY customer_id
),
durations AS (
    SELECT segment, (coalesce(dates[2], DATE '{TODAY}') - dates[1])::INT AS days,
        sum(count(*)) OVER (PARTITION BY segment ORDER BY days DESC)::BIGINT AS at_risk,
        count(dates[2]) AS returned, count(*) - count(dates[2]) AS censored
    FROM customers GROUP BY 1, 2
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY segment ORDER BY days) AS not_returned_share FROM durations
"""
