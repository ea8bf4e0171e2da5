"""Queries for visitor journeys through the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import followup, identity, journeys
from retail_marts.queries.shared_sql import EVENTS, FUNNEL_STEPS, with_sessions
from retail_marts.sources.tables import read_table, read_tables


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each checkout funnel step in order, by device."""
    return journeys.ordered_session_funnel(read_table(spark, data_dir, "web_events"))


ORDERED_SESSION_FUNNEL_SQL = f"""
WITH trails AS (
    SELECT first(device ORDER BY ts, event_id) AS device, string_agg(step::VARCHAR, '' ORDER BY ts, step) AS trail
    FROM {with_sessions(EVENTS)} LEFT JOIN {FUNNEL_STEPS} USING (event_name) GROUP BY user_id, session_no
),
counts AS (
    SELECT device, step::INT AS step,
        count(*) FILTER (trail LIKE '%' || array_to_string(range(1, step + 1), '%') || '%') AS sessions
    FROM (SELECT *, unnest(range(1, 6)) AS step FROM trails) GROUP BY 1, 2
)
SELECT device, step, event_name, sessions,
    100 * sessions / nullif(lag(sessions) OVER (PARTITION BY device ORDER BY step), 0) AS conversion_pct
FROM counts JOIN {FUNNEL_STEPS} USING (step)
"""


def landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and add-to-cart, checkout and purchase rates by landing page."""
    return journeys.landing_pages(read_table(spark, data_dir, "web_events"))


LANDING_PAGES_SQL = f"""
SELECT page_path, count(*) AS sessions,
    avg(if(list_contains(names, 'add_to_cart'), 100, 0)) AS add_to_cart_pct,
    avg(if(list_contains(names, 'begin_checkout'), 100, 0)) AS begin_checkout_pct,
    avg(if(list_contains(names, 'purchase'), 100, 0)) AS purchase_pct
FROM (
    SELECT first(page_path ORDER BY ts, event_id) AS page_path, list(event_name) AS names
    FROM {with_sessions(EVENTS)} GROUP BY user_id, session_no
)
GROUP BY page_path
"""


def web_followup(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Measure conversion from a web visit to a member deal use within ``days`` days, by traffic source."""
    return followup.web_followup(
        **read_tables(spark, data_dir, "web_events", "deal_uses"), days=days
    )


WEB_FOLLOWUP_SQL = """
WITH visits AS (
    SELECT customer_id, ts::DATE AS day, first(source ORDER BY ts, event_id) AS source
    FROM web_events WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
),
outcomes AS (
    SELECT source, min(date - day) AS wait, sum(revenue) AS revenue
    FROM visits LEFT JOIN deal_uses u ON u.customer_id = visits.customer_id AND date BETWEEN day AND day + 7
    GROUP BY visits.customer_id, day, source
)
SELECT source, count(*) AS visit_days, count(wait) AS followed, 100 * count(wait) / count(*) AS followed_pct,
    avg(wait) AS mean_days, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM outcomes GROUP BY source
"""


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each web purchase to the traffic source of its last non-direct touch."""
    return journeys.purchase_attribution(read_table(spark, data_dir, "web_events"))


PURCHASE_ATTRIBUTION_SQL = f"""
WITH purchases AS (SELECT * FROM {EVENTS} WHERE event_name = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL),
touches AS (
    SELECT * FROM {EVENTS} WHERE event_name IS DISTINCT FROM 'purchase' AND source NOT IN ('', '(direct)', '(not set)')
)
SELECT p.event_id, p.user_id, coalesce(t.source, '(direct)') AS credited_source, t.event_id AS touch_event_id
FROM purchases p LEFT JOIN touches t ON t.user_id = p.user_id AND t.ts BETWEEN p.ts - INTERVAL 720 HOUR AND p.ts
QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY t.ts DESC, t.event_id DESC) = 1
"""


def visitor_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve browsers linked by shared customer IDs to a single visitor ID."""
    return identity.visitor_identity(read_table(spark, data_dir, "web_events"))


VISITOR_IDENTITY_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT user_id, customer_id FROM web_events WHERE user_id IS NOT NULL),
reach(user_id, is_browser, id) AS (
    SELECT user_id, true, user_id FROM seen
    UNION
    SELECT reach.user_id, NOT is_browser, other FROM reach JOIN (
        SELECT true AS is_browser, user_id AS id, customer_id AS other FROM seen WHERE customer_id IS NOT NULL
        UNION ALL SELECT false, customer_id, user_id FROM seen
    ) USING (is_browser, id)
)
SELECT user_id, min(id) FILTER (is_browser) AS visitor_id, count(*) FILTER (is_browser) AS browsers,
    count(*) FILTER (NOT is_browser) AS customers
FROM reach GROUP BY user_id
"""


def page_purchase_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a visit continues from each page to a purchase."""
    return journeys.page_purchase_value(read_table(spark, data_dir, "web_events"))


def source_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of removing each traffic source on web shop conversion."""
    return journeys.source_removal_effect(read_table(spark, data_dir, "web_events"))
