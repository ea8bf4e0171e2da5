"""Data quality queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import anomalies, quality
from retail_marts.periods import Period
from retail_marts.queries.defaults import LAST_TWO_YEARS
from retail_marts.queries.shared_sql import as_date
from retail_marts.sources.tables import read_table, read_tables


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a city, code, account or service across multiple report rows."""
    return quality.spelling_variants(read_tables(spark, data_dir, *quality.REPORT_KEYS))


_KEY_VALUES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value FROM {table}"
    for table, columns in quality.REPORT_KEYS.items()
    for column in columns
)

SPELLING_VARIANTS_SQL = f"""
SELECT *, first_value(value) OVER alike AS usual_value, max("rows") OVER alike AS usual_rows
FROM (SELECT *, count(*) AS "rows" FROM ({_KEY_VALUES}) WHERE trim(value, ' ') <> '' GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY table_name, column_name, nfc_normalize(lower(trim(value, ' '))) ORDER BY "rows" DESC, value
)
QUALIFY value <> usual_value
"""


def coupon_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each campaign for unreconciled coupon counts, duplicate rows and missing or invalid dates."""
    return quality.coupon_ledger_audit(read_table(spark, data_dir, "coupons"))


COUPON_LEDGER_AUDIT_SQL = f"""
WITH checked AS (
    SELECT *, row_number() OVER (PARTITION BY coupons) > 1 AS is_repeat,
        coalesce(sent, 0) - coalesce(list_sum([redeemed, expired, outstanding]), 0) AS gap
    FROM coupons
)
SELECT campaign, count(*) AS "rows", count(*) FILTER (is_repeat) AS repeated_rows,
    count(*) - count({as_date("date")}) AS undated_rows, count(*) FILTER (gap <> 0) AS unbalanced_rows,
    sum(gap)::BIGINT AS unaccounted, coalesce(sum(revenue) FILTER (is_repeat), 0)::DOUBLE AS repeated_revenue
FROM checked GROUP BY campaign
"""


def daily_anomalies(
    spark: SparkSession, data_dir: str, period: Period = LAST_TWO_YEARS
) -> DataFrame:
    """Compare daily revenue, bookings and web events with their day-of-week baselines and flag anomalies."""
    tables = read_tables(spark, data_dir, "deal_uses", "appointments", "web_events")
    return anomalies.detect_weekday_anomalies(
        anomalies.daily_series(**tables, period=period), period
    )


DAILY_ANOMALIES_SQL = f"""
WITH days(metric, label, date, amount) AS (
    SELECT 'deal_revenue', category, date, sum(revenue)::DECIMAL(30, 4) FROM deal_uses GROUP BY 2, 3
    UNION ALL SELECT 'bookings', service, date, count(*) FROM appointments GROUP BY 2, 3
    UNION ALL SELECT 'web_events', event_name, ts::DATE, count(DISTINCT event_id) FROM web_events GROUP BY 2, 3
),
taken AS (FROM days WHERE date BETWEEN DATE '{LAST_TWO_YEARS.start}' AND DATE '{LAST_TWO_YEARS.end}'),
calendar AS (
    SELECT metric, label, min(date) + unnest(range(DATE '{LAST_TWO_YEARS.end}' - min(date) + 1))::INT AS date, 0
    FROM taken GROUP BY 1, 2
),
histories AS (
    SELECT *, list_sort(list(amount) OVER weeks_before) AS history
    FROM (SELECT metric, label, date, sum(amount) AS amount FROM (FROM taken UNION ALL FROM calendar) GROUP BY 1, 2, 3)
    WINDOW weeks_before AS (
        PARTITION BY metric, label, dayofweek(date) ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
),
medians AS (SELECT *, (history[4] + history[5]) * 0.5 AS middle FROM histories WHERE len(history) = 8)
SELECT metric, label, date, amount::DOUBLE AS value, middle::DOUBLE AS expected,
    (distances[4] + distances[5])::DOUBLE / 2 AS spread,
    (amount - middle)::DOUBLE / (1.4826 * nullif(spread, 0)) AS score, coalesce(abs(score) > 3.5, false) AS alert
FROM (SELECT *, list_sort([abs(past - middle) FOR past IN history]) AS distances FROM medians)
"""
