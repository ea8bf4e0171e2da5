"""Queries on the web shop's traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import audience, sessions, web
from retail_marts.periods import Period
from retail_marts.queries.defaults import LAST_30_DAYS
from retail_marts.queries.shared_sql import (
    EVENTS,
    FUNNEL_STEPS,
    percent_half_even,
    rounded,
    with_sessions,
)
from retail_marts.sources.paths import materialize
from retail_marts.sources.tables import read_table

_RECENT = f"(SELECT * FROM {EVENTS} WHERE ts::DATE BETWEEN DATE '2025-05-31' AND DATE '2025-06-30')"


def _read_traffic(
    spark: SparkSession, data_dir: str, period: Period
) -> sessions.Traffic:
    return sessions.Traffic.during(read_table(spark, data_dir, "web_events"), period)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign web events to sessions."""
    return sessions.sessionize(read_table(spark, data_dir, "web_events"))


SESSIONIZE_SQL = f"""
SELECT event_id, user_id, session_no, min(ts) OVER (PARTITION BY user_id, session_no) AS session_start
FROM {with_sessions(EVENTS)}
"""


def web_kpis(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the website page's KPIs: users, sessions, page views and engagement rate."""
    return web.web_kpis(_read_traffic(spark, data_dir, period))


WEB_KPIS_SQL = f"""
SELECT count(DISTINCT user_id) AS users, count(*) AS sessions,
    (SELECT count(*) FROM {_RECENT} WHERE event_name = 'page_view') AS page_views,
    coalesce(avg(engaged), 0) AS engagement_rate
FROM (
    SELECT user_id, if(count(*) > 1 OR bool_or(event_name = 'purchase'), 1, 0) AS engaged
    FROM {with_sessions(_RECENT)} GROUP BY user_id, session_no
)
"""


def web_daily(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Count distinct users and sessions per day."""
    return web.web_daily(_read_traffic(spark, data_dir, period))


WEB_DAILY_SQL = f"""
SELECT e.ts::DATE AS date, count(DISTINCT e.user_id) AS users,
    count(DISTINCT (s.user_id, session_no)) FILTER (session_no IS NOT NULL) AS sessions
FROM {_RECENT} e LEFT JOIN {with_sessions(_RECENT)} s USING (event_id) GROUP BY 1
"""


def web_top_pages(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS, n: int = 20
) -> DataFrame:
    """Return the top `n` pages by page views."""
    return web.web_top_pages(_read_traffic(spark, data_dir, period), n)


WEB_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, page_path NULLS LAST) AS INT) AS position,
    page_path, count(*) AS page_views
FROM {_RECENT} WHERE event_name = 'page_view' GROUP BY page_path QUALIFY position <= 20
"""


def web_sources(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS, n: int = 20
) -> DataFrame:
    """Return the top `n` traffic sources by session count."""
    return web.web_sources(_read_traffic(spark, data_dir, period), n)


WEB_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source NULLS LAST) AS INT) AS position,
    source, count(*) AS sessions
FROM (SELECT first(source ORDER BY ts, event_id) AS source FROM {with_sessions(_RECENT)} GROUP BY user_id, session_no)
GROUP BY source QUALIFY position <= 20
"""


def web_devices(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Return the user count and share for each device type."""
    return web.web_devices(_read_traffic(spark, data_dir, period))


WEB_DEVICES_SQL = f"""
SELECT device, count(user_id) AS users, 100 * count(user_id) / nullif(sum(count(user_id)) OVER (), 0) AS share_pct
FROM (
    SELECT device, user_id FROM {_RECENT} WHERE user_id IS NOT NULL
    UNION SELECT unnest(['desktop', 'mobile', 'tablet']), NULL
)
GROUP BY device
"""


def web_search_terms(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS, n: int = 10
) -> DataFrame:
    """Return the top search terms for the website page."""
    return web.web_search_terms(_read_traffic(spark, data_dir, period), n)


WEB_SEARCH_TERMS_SQL = rf"""
SELECT * FROM (
    SELECT search_term, count(*) AS events FROM {_RECENT}
    GROUP BY search_term ORDER BY count(*) DESC, search_term NULLS LAST LIMIT 10
)
WHERE search_term <> '(not set)' AND NOT regexp_full_match(search_term, '[ \t\r\n]*')
"""


def checkout_funnel(
    spark: SparkSession, data_dir: str, period: Period = LAST_30_DAYS
) -> DataFrame:
    """Compute the funnel chart data from page view to purchase, based on event counts."""
    return web.checkout_funnel(_read_traffic(spark, data_dir, period))


CHECKOUT_FUNNEL_SQL = f"""
WITH counts AS (
    SELECT step, event_name, count(event_id) AS n, lead(count(event_id)) OVER (ORDER BY step) AS next_n,
        greatest(max(count(event_id)) OVER (), 1) AS largest
    FROM {FUNNEL_STEPS} LEFT JOIN {_RECENT} USING (event_name) GROUP BY step, event_name
)
SELECT step, event_name, n AS events,
    CASE WHEN step < 5 THEN coalesce({percent_half_even("next_n", "n")}, 0) END AS conversion_pct,
    (100 - conversion_pct::DECIMAL(18, 1))::DOUBLE AS drop_off_pct,
    greatest({rounded("100 * n", "largest", 0, half_even=True)}, 35)::INT AS width_pct
FROM counts
"""


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day from materialized daily sketches."""
    sketches = audience.daily_user_sketches(read_table(spark, data_dir, "web_events"))
    return audience.estimate_rolling_users(materialize(sketches, "daily-user-sketches"))


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the terms that account for at least `min_share` of searches over the full history."""
    return web.frequent_searches(read_table(spark, data_dir, "web_events"), min_share)


APPROX_FREQUENT_SEARCHES_SQL = f"""
SELECT term, count(*) AS searches, (sum(count(*)) OVER ())::BIGINT AS total_searches
FROM (
    SELECT lower(trim(search_term, ' ' || chr(9) || chr(10) || chr(13))) AS term
    FROM {EVENTS} WHERE event_name = 'search'
)
WHERE term NOT IN ('', '(not set)') GROUP BY term QUALIFY 500 * searches >= total_searches
"""
