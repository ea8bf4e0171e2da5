"""Queries that replay a stored table through a streaming job and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.queries.shared_sql import (
    EVENTS,
    FUNNEL_STEPS,
    INBOX,
    deal_fields,
    field,
    month,
    with_sessions,
)
from retail_marts.sources.paths import ScratchFolder
from retail_marts.sources.tables import read_table
from retail_marts.sources.warehouse import create_scratch_warehouse
from retail_marts.streaming.deal_exports import DealExportIngest
from retail_marts.streaming.feeds import replay_table
from retail_marts.streaming.followers import CurrentFollowers
from retail_marts.streaming.job import StreamJob
from retail_marts.streaming.revenue import CityRevenue
from retail_marts.streaming.web import AbandonedCarts, HourlyFunnel, WebSessions


def _create_job_folder(spark: SparkSession) -> str:
    return str(ScratchFolder(spark, "stream"))


def _replay(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    with ScratchFolder(spark, "feed") as feed_dir:
        return job.catch_up(
            replay_table(spark, data_dir, job.source_table, str(feed_dir))
        )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deal export lines into typed rows, quarantining invalid ones."""
    export_files = read_table(spark, data_dir, "export_files")
    job = DealExportIngest(
        spark, _create_job_folder(spark), create_scratch_warehouse(spark), export_files
    )
    return _replay(spark, data_dir, job)


_CHECKED_FIELDS = ("customer_id", "date", "discount", "revenue")

STREAM_EXPORT_INGEST_SQL = f"""
WITH {INBOX},
typed AS (SELECT *, {deal_fields()} FROM lines WHERE target_table = 'deal_uses' AND is_record)
SELECT line_id, export_name,
    if(
        {" OR ".join(f"({field(name)} IS NOT NULL AND {name} IS NULL)" for name in _CHECKED_FIELDS)},
        'quarantined', 'loaded'
    ) AS status,
    customer_id, date, pricing_code, deal, discount, revenue, category
FROM typed
"""


def stream_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate deal revenue by month and member city."""
    job = CityRevenue(
        spark, _create_job_folder(spark), read_table(spark, data_dir, "members")
    )
    return _replay(spark, data_dir, job)


STREAM_REVENUE_MONTHLY_SQL = f"""
SELECT {month("date")} AS month, city, count(*) AS uses,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(discount), 0)::DOUBLE AS discount
FROM deal_uses LEFT JOIN (SELECT customer_id, min(city) AS city FROM members GROUP BY 1) USING (customer_id)
GROUP BY 1, 2
"""


def stream_current_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each platform's current and peak follower counts."""
    return _replay(spark, data_dir, CurrentFollowers(spark, _create_job_folder(spark)))


STREAM_CURRENT_FOLLOWERS_SQL = """
SELECT platform, max(date) AS date, last(followers ORDER BY date, seq) AS followers,
    max(followers) AS peak_followers, count(*) AS snapshots
FROM follower_counts WHERE platform IS NOT NULL AND date IS NOT NULL AND followers IS NOT NULL GROUP BY platform
"""


def stream_funnel_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count funnel events by hour and device."""
    return _replay(spark, data_dir, HourlyFunnel(spark, _create_job_folder(spark)))


STREAM_FUNNEL_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour_start, device, event_name, count(*) AS events
FROM {EVENTS} JOIN {FUNNEL_STEPS} USING (event_name) WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""


def stream_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the web event stream and return one row per session."""
    return _replay(spark, data_dir, WebSessions(spark, _create_job_folder(spark)))


STREAM_WEB_SESSIONS_SQL = f"""
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views, count(*) FILTER (event_name = 'purchase') AS purchases,
    count(*) > 1 OR purchases > 0 AS engaged
FROM {with_sessions(EVENTS)} GROUP BY user_id, session_no
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect abandoned add-to-cart events in the stream so that reminders can be sent."""
    return _replay(spark, data_dir, AbandonedCarts(spark, _create_job_folder(spark)))


STREAM_ABANDONED_CARTS_SQL = f"""
WITH tracked AS (SELECT * FROM {EVENTS} WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, user_id, ts, page_path, customer_id FROM tracked cart
WHERE event_name = 'add_to_cart' AND ts + INTERVAL 24 HOUR < (SELECT max(ts) FROM tracked) AND NOT EXISTS (
    SELECT 1 FROM tracked WHERE event_name = 'purchase' AND user_id = cart.user_id
        AND ts BETWEEN cart.ts AND cart.ts + INTERVAL 24 HOUR
)
"""
