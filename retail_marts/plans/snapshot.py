"""Publish all datasets that the dashboard loads at startup as a single snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_marts.concurrency import JobPool, run_for_each
from retail_marts.functions.columns import month_start
from retail_marts.functions.frames import create_local_df, with_row_counts
from retail_marts.functions.parsing import parse_date
from retail_marts.operators import (
    appointments,
    channels,
    coupons,
    deals,
    followers,
    home,
    members,
    newsletters,
    pilot,
    retention,
    social,
    web,
)
from retail_marts.operators.display_lists import with_positions
from retail_marts.operators.sessions import Traffic
from retail_marts.periods import Period, Pilot
from retail_marts.sources.paths import ScratchFolder, SharedPath
from retail_marts.sources.tables import MissingTableError
from retail_marts.sources.versions import VersionedFolder

SOURCE_TABLES = channels.SOURCE_TABLES

# Optional lists published in display order: five of the datasets, plus three full tables for drill-down.
DISPLAY_LISTS = (
    *(
        "deal_performance",
        "coupon_performance",
        "post_type_performance",
        "revenue_monthly",
        "coupon_monthly",
    ),
    *("newsletters", "follower_counts", "coupons"),
)
LIST_TABLES = ("deal_uses", "coupons", "posts", "newsletters", "follower_counts")
LIST_PREFIX = "list_"

DatasetBuilders = dict[str, Callable[[], DataFrame]]


def publish_snapshot(
    tables: Mapping[str, DataFrame],
    as_of: date,
    pilot_periods: Pilot,
    folder: str,
    lists: Sequence[str] = (),
) -> DataFrame:
    """Publish all datasets and the requested `DISPLAY_LISTS` as the current snapshot, and return its manifest.

    A DataFrame's file listing is fixed at creation, so all datasets see the same state of
    `tables`. Readers continue to see the previous snapshot until the last dataset is written.
    """
    if missing := [name for name in SOURCE_TABLES if name not in tables]:
        raise MissingTableError(
            f"the snapshot cannot be made without the source tables {missing}"
        )
    web_events = tables["web_events"]
    spark = web_events.sparkSession
    draft = VersionedFolder(SharedPath(spark, folder)).draft(as_of=as_of.isoformat())

    def write_dataset(name: str, build: Callable[[], DataFrame]) -> dict:
        return (draft.folder / name).hold(build()).schema.jsonValue()

    with ScratchFolder(spark, "summaries") as scratch, JobPool(spark) as pool:
        recent_traffic = pool.submit(
            Traffic.during(web_events, Period.looking_back(as_of)).stored,
            scratch / "recent",
        )
        pilot_traffic = pool.submit(
            Traffic.around(web_events, pilot_periods).stored, scratch / "pilot"
        )
        deal_uses = tables["deal_uses"]
        by_customer = pool.submit(
            (scratch / "customers").hold, deals.summarize_uses(deal_uses, "customer_id")
        )
        by_deal = pool.submit(
            (scratch / "deals").hold, _summarize_by_deal_and_month(deal_uses)
        )
        inputs = {**tables, "deal_uses": by_deal.result()}
        builders = _shop_dataset_builders(
            inputs, by_customer.result(), as_of
        ) | _list_builders(inputs, lists, scratch)
        futures = {
            name: pool.submit(write_dataset, name, build)
            for name, build in builders.items()
        }
        for name, build in _web_dataset_builders(
            recent_traffic.result(), pilot_traffic.result()
        ).items():
            futures[name] = pool.submit(write_dataset, name, build)
        draft.details["schemas"] = {
            name: future.result() for name, future in futures.items()
        }
    draft.publish()
    return snapshot_manifest(spark, folder)


def publish_lists(
    tables: Mapping[str, DataFrame], folder: str, lists: Sequence[str] = DISPLAY_LISTS
) -> None:
    """Publish a snapshot under `folder` that contains only the given lists, built from `LIST_TABLES`."""
    spark = tables["deal_uses"].sparkSession
    draft = VersionedFolder(SharedPath(spark, folder)).draft()
    with ScratchFolder(spark, "lists") as scratch:
        builders = _list_builders(tables, lists, scratch)
        written_dfs = run_for_each(
            spark, lambda name: (draft.folder / name).hold(builders[name]()), builders
        )
    draft.details["schemas"] = {
        name: df.schema.jsonValue()
        for name, df in zip(builders, written_dfs, strict=True)
    }
    draft.publish()


def read_list(spark: SparkSession, folder: str, name: str, **filters: str) -> DataFrame:
    """Read a published list in display order, with optional equality filters, e.g. on `coupon_code` or `platform`."""
    df = read_snapshot(spark, folder).get(LIST_PREFIX + name)
    if df is None:
        raise MissingTableError(f"the snapshot under {folder} has no list '{name}'")
    for column, value in filters.items():
        df = df.filter(df[column] == value)
    return df.orderBy("position")


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the datasets of the current snapshot, keyed by name."""
    version = VersionedFolder(SharedPath(spark, folder)).current()
    if version is None:
        raise FileNotFoundError(f"no snapshot has been published under {folder}")
    return {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            str(version.folder / name)
        )
        for name, schema in version.details["schemas"].items()
    }


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `dataset` in the current snapshot with its `row_count` and `column_count`."""
    datasets = read_snapshot(spark, folder)
    column_counts = [(name, len(df.columns)) for name, df in datasets.items()]
    manifest_df = create_local_df(
        spark, column_counts, "dataset string, column_count int"
    )
    return with_row_counts(manifest_df, "dataset", datasets).select(
        "dataset", "row_count", "column_count"
    )


def _summarize_by_deal_and_month(deal_uses: DataFrame) -> DataFrame:
    return deals.summarize_uses(
        deal_uses, "pricing_code", "category", month_start("date").alias("date")
    )


def _list_builders(
    tables: Mapping[str, DataFrame], names: Sequence[str], scratch: SharedPath
) -> DatasetBuilders:
    source_builders = {
        "deal_performance": lambda: deals.deal_performance(tables["deal_uses"]),
        "coupon_performance": lambda: coupons.coupon_performance(tables["coupons"]),
        "post_type_performance": lambda: social.post_type_performance(tables["posts"]),
        "revenue_monthly": lambda: deals.revenue_monthly(tables["deal_uses"]),
        "coupon_monthly": lambda: coupons.coupon_monthly(tables["coupons"]),
        "newsletters": lambda: tables["newsletters"],
        "follower_counts": lambda: tables["follower_counts"],
        "coupons": lambda: tables["coupons"].withColumn("date", parse_date("date")),
    }

    def build_list(name: str) -> DataFrame:
        return with_positions(
            name, source_builders[name](), scratch / (LIST_PREFIX + name)
        )

    return {LIST_PREFIX + name: partial(build_list, name) for name in names}


def _shop_dataset_builders(
    tables: Mapping[str, DataFrame], by_customer: DataFrame, as_of: date
) -> DatasetBuilders:
    """Return the shop dataset builders.

    Deal uses are passed pre-aggregated: by deal and month in `tables`, and by customer in `by_customer`.
    """
    deal_uses_df = tables["deal_uses"]
    members_df = tables["members"]
    posts_df = tables["posts"]
    newsletters_df = tables["newsletters"]
    bookings_df = tables["appointments"]
    return {
        "home_kpi_report": partial(
            home.home_kpi_report, deal_uses_df, newsletters_df, bookings_df, by_customer
        ),
        "post_performance": partial(social.post_performance, posts_df),
        "post_type_performance": partial(social.post_type_performance, posts_df),
        "social_kpis": partial(social.social_kpis, posts_df),
        "social_by_platform": partial(social.social_by_platform, posts_df),
        "follower_range": partial(followers.follower_range, tables["follower_counts"]),
        "follower_growth": partial(
            followers.follower_growth, tables["follower_counts"]
        ),
        "revenue_by_city": partial(
            members.revenue_by_city, members.customer_360(members_df, by_customer)
        ),
        "member_kpis": partial(members.member_kpis, members_df, by_customer, as_of),
        "member_pulse": partial(members.member_pulse, members_df, as_of),
        "member_growth_monthly": partial(members.member_growth_monthly, members_df),
        "customer_types": partial(retention.customer_types, by_customer),
        "retention_report": partial(
            retention.retention_report, by_customer, members_df, bookings_df
        ),
        "revenue_monthly": partial(deals.revenue_monthly, deal_uses_df),
        "deal_performance": partial(deals.deal_performance, deal_uses_df),
        "deal_totals": partial(deals.deal_totals, deal_uses_df),
        "appointments_by_service": partial(
            appointments.appointments_by_service, bookings_df
        ),
        "appointments_monthly": partial(appointments.appointments_monthly, bookings_df),
        "appointment_kpis": partial(appointments.appointment_kpis, bookings_df),
        "newsletter_rates": partial(newsletters.newsletter_rates, newsletters_df),
        "newsletter_summary": partial(newsletters.newsletter_summary, newsletters_df),
        "newsletter_best_worst": partial(
            newsletters.newsletter_best_worst, newsletters_df
        ),
        "coupon_kpis": partial(coupons.coupon_kpis, tables["coupons"]),
        "coupon_monthly": partial(coupons.coupon_monthly, tables["coupons"]),
        "coupon_performance": partial(coupons.coupon_performance, tables["coupons"]),
        "coupon_scorecard": partial(coupons.coupon_scorecard, tables["coupons"]),
    }


def _web_dataset_builders(
    recent_traffic: Traffic, pilot_traffic: Traffic
) -> DatasetBuilders:
    return {
        "web_kpis": partial(web.web_kpis, recent_traffic),
        "web_daily": partial(web.web_daily, recent_traffic),
        "web_top_pages": partial(web.web_top_pages, recent_traffic),
        "web_sources": partial(web.web_sources, recent_traffic),
        "web_devices": partial(web.web_devices, recent_traffic),
        "web_search_terms": partial(web.web_search_terms, recent_traffic),
        "checkout_funnel": partial(web.checkout_funnel, recent_traffic),
        "pilot_kpis": partial(pilot.pilot_kpis, pilot_traffic),
        "pilot_funnel": partial(pilot.pilot_funnel, pilot_traffic),
        "pilot_devices": partial(pilot.pilot_devices, pilot_traffic),
        "pilot_daily": partial(pilot.pilot_daily, pilot_traffic),
        "pilot_uplift": partial(pilot.pilot_uplift, pilot_traffic),
    }
