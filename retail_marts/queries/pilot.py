"""Queries that evaluate the site pilot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import pilot
from retail_marts.operators.sessions import Traffic
from retail_marts.periods import Pilot
from retail_marts.queries.defaults import SITE_PILOT
from retail_marts.queries.shared_sql import (
    EVENTS,
    FUNNEL_STEPS,
    change_label,
    percent_half_even,
    with_sessions,
)
from retail_marts.sources.tables import read_table

_EVENTS = f"""(
    SELECT *, if(ts::DATE < DATE '2025-05-28', 'before', 'after') AS period
    FROM {EVENTS} WHERE ts::DATE BETWEEN DATE '2025-04-28' AND DATE '2025-06-28'
)"""
_SESSION_EVENTS = with_sessions(_EVENTS, "period, user_id")
_SESSIONS = f"""(
    SELECT period, user_id, list(event_name) AS names, list(device) AS devices
    FROM {_SESSION_EVENTS} GROUP BY period, user_id, session_no
)"""


def _read_traffic(spark: SparkSession, data_dir: str, periods: Pilot) -> Traffic:
    return Traffic.around(read_table(spark, data_dir, "web_events"), periods)


def pilot_kpis(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Return website KPIs for the periods before and after the pilot launch."""
    return pilot.pilot_kpis(_read_traffic(spark, data_dir, periods))


PILOT_KPIS_SQL = f"""
SELECT period, days, count(DISTINCT user_id) AS users, count(user_id) AS sessions,
    (SELECT count(*) FROM {_EVENTS} e WHERE e.period = periods.period AND event_name = 'page_view') AS page_views,
    avg(if(len(names) > 1 OR list_contains(names, 'purchase'), 1, 0)) AS engagement_rate
FROM (VALUES ('before', 30), ('after', 32)) AS periods(period, days) LEFT JOIN {_SESSIONS} USING (period)
GROUP BY period, days
"""


def pilot_funnel(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Count funnel events before and after the pilot launch."""
    return pilot.pilot_funnel(_read_traffic(spark, data_dir, periods))


PILOT_FUNNEL_SQL = f"""
SELECT period, event_name, count(*) AS events FROM {_EVENTS} JOIN {FUNNEL_STEPS} USING (event_name) GROUP BY 1, 2
"""


def pilot_devices(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Return session counts and shares by device before and after the pilot launch."""
    return pilot.pilot_devices(_read_traffic(spark, data_dir, periods))


PILOT_DEVICES_SQL = f"""
SELECT *, 100 * sessions / sum(sessions) OVER (PARTITION BY period) AS share_pct
FROM (SELECT period, device, count(DISTINCT (user_id, session_no)) AS sessions FROM {_SESSION_EVENTS} GROUP BY 1, 2)
"""


def pilot_daily(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Count daily sessions before and after the pilot launch for the line chart."""
    return pilot.pilot_daily(_read_traffic(spark, data_dir, periods))


PILOT_DAILY_SQL = f"""
SELECT ts::DATE AS date, period, count(DISTINCT (user_id, session_no)) AS sessions FROM {_SESSION_EVENTS} GROUP BY 1, 2
"""


def pilot_uplift(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Compute the uplift in the pilot's four target metrics."""
    return pilot.pilot_uplift(_read_traffic(spark, data_dir, periods))


PILOT_UPLIFT_SQL = f"""
WITH counts AS (
    SELECT metric, count(*) FILTER (period = 'before') AS before_count,
        count(*) FILTER (period = 'after') AS after_count
    FROM (
        SELECT event_name AS metric, period FROM {FUNNEL_STEPS} LEFT JOIN {_EVENTS} USING (event_name) WHERE step >= 3
        UNION ALL SELECT 'mobile_sessions', period FROM {_SESSIONS} WHERE list_contains(devices, 'mobile')
        UNION ALL SELECT 'mobile_sessions', NULL
    )
    GROUP BY metric
)
SELECT *,
    if(
        metric <> 'mobile_sessions' AND 0 IN (before_count, after_count), 0,
        {percent_half_even("after_count - before_count", "before_count")}
    ) AS uplift_pct,
    {percent_half_even("after_count - before_count", "greatest(before_count, 1)")} AS conclusion_pct
FROM counts
"""


def pilot_conclusion(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Return each metric's percentage change and signed label for the pilot page's summary table."""
    return pilot.pilot_conclusion(_read_traffic(spark, data_dir, periods))


PILOT_CONCLUSION_SQL = f"""
SELECT metric, conclusion_pct AS change_pct, {change_label("conclusion_pct")} AS label FROM ({PILOT_UPLIFT_SQL})
"""


def pilot_significance(
    spark: SparkSession, data_dir: str, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Test conversion rate changes for statistical significance with a two-proportion z-test."""
    return pilot.pilot_significance(_read_traffic(spark, data_dir, periods))


PILOT_SIGNIFICANCE_SQL = f"""
WITH tests AS (SELECT unnest(['all', 'mobile']) AS audience, event_name FROM {FUNNEL_STEPS} WHERE step >= 3),
counts AS (
    SELECT audience, event_name,
        count(*) FILTER (period = 'before') AS n_before,
        count(*) FILTER (period = 'before' AND list_contains(names, event_name)) AS hits_before,
        count(*) FILTER (period = 'after') AS n_after,
        count(*) FILTER (period = 'after' AND list_contains(names, event_name)) AS hits_after,
        (hits_before + hits_after) / nullif(n_before + n_after, 0) AS p
    FROM tests LEFT JOIN {_SESSIONS} ON audience = 'all' OR list_contains(devices, 'mobile') GROUP BY 1, 2
)
SELECT * EXCLUDE (p), CASE WHEN n_before > 0 AND n_after > 0 AND p NOT IN (0, 1) THEN
    (hits_after / n_after - hits_before / n_before) / sqrt(p * (1 - p) * (1 / n_before + 1 / n_after)) END AS z_score
FROM counts
"""
