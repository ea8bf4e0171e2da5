"""Definitions, refresh logic and view health checks for the staging and mart layers."""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import starmap, zip_longest

from pyspark.sql import DataFrame

from retail_marts.concurrency import JobPool, run_for_each
from retail_marts.errors import SPARK_ERRORS, short_error_message
from retail_marts.functions.columns import month_start
from retail_marts.functions.frames import create_local_df, with_row_counts
from retail_marts.operators import (
    channels,
    coupons,
    deals,
    followers,
    home,
    members,
    retention,
    social,
)
from retail_marts.operators.cleaning import conform_columns_sql
from retail_marts.periods import Period
from retail_marts.plans.monthly import MONTHLY_TOTALS, refresh_monthly_totals
from retail_marts.sources.paths import ScratchFolder, SharedPath
from retail_marts.sources.tables import SCHEMAS
from retail_marts.sources.versions import Version, VersionedFolder
from retail_marts.sources.warehouse import MONTH_FOLDER, TABLE, VIEW, Warehouse

log = logging.getLogger(__name__)

PLACEHOLDER = re.compile(r"\{(\w+\.\w+)\}")

Summary = Callable[[DataFrame], DataFrame]


class MartError(RuntimeError):
    """Raised when a mart fails to rebuild. That mart and all subsequent marts are left unchanged."""

    def __init__(self, mart: str, cause: Exception):
        super().__init__(
            f"the refresh stopped at mart '{mart}': {short_error_message(cause)}"
        )
        self.mart = mart


@dataclass(frozen=True)
class Mart:
    """Definition of a materialized table or a view, with its upstream dependencies listed in `reads`.

    For a table, `build` takes the dependencies as DataFrames and returns a DataFrame. For a view, or a
    table with `in_sql` set, it takes them as SQL relations and returns a query. A table can pre-aggregate
    its leading inputs with `summaries`; marts that use the same summary of an input share a single scan.
    """

    name: str
    kind: str
    build: Callable[..., DataFrame | str]
    reads: Sequence[str]
    layer: str = "mart"
    in_sql: bool = False
    summaries: Sequence[Summary] = ()

    @classmethod
    def from_sql(cls, name: str, kind: str, query: str) -> Mart:
        """A mart defined by Spark SQL in which placeholders such as `{raw.deal_uses}` name what it reads."""
        dependencies = sorted(set(PLACEHOLDER.findall(query)))

        def render_query(*relations: str) -> str:
            relations_by_name = dict(zip(dependencies, relations, strict=True))
            return PLACEHOLDER.sub(
                lambda placeholder: relations_by_name[placeholder[1]], query
            )

        return cls(name, kind, render_query, dependencies, in_sql=True)

    @property
    def full_name(self) -> str:
        return f"{self.layer}.{self.name}"


def _staged_newsletters_sql(newsletters: str) -> str:
    return f"SELECT {', '.join(SCHEMAS['newsletters'].names)} FROM {newsletters}"


def _uses_by_customer(deal_uses: DataFrame) -> DataFrame:
    return deals.summarize_uses(deal_uses, "customer_id", amounts=["revenue"])


def _uses_by_month(deal_uses: DataFrame) -> DataFrame:
    return deals.summarize_uses(
        deal_uses, month_start("date").alias("date"), amounts=["revenue"]
    )


def _home_cards(
    by_month: DataFrame,
    by_customer: DataFrame,
    newsletters: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    return home.home_kpi_report(by_month, newsletters, bookings, by_customer)


def _member_profiles(by_customer: DataFrame, member_file: DataFrame) -> DataFrame:
    return members.customer_360(member_file, by_customer)


STAGED_NEWSLETTERS = Mart(
    "staged_newsletters",
    VIEW,
    _staged_newsletters_sql,
    ["raw.newsletters"],
    layer="staging",
)


def standard_marts(as_of: date) -> list[Mart]:
    """Return the dashboard's marts in dependency order."""
    raw_deal_uses = "raw.deal_uses"
    raw_members = "raw.members"
    raw_posts = "raw.posts"
    return [
        STAGED_NEWSLETTERS,
        Mart(
            "customer_360",
            TABLE,
            _member_profiles,
            [raw_deal_uses, raw_members],
            summaries=[_uses_by_customer],
        ),
        Mart("coupon_kpis", TABLE, coupons.coupon_kpis, ["raw.coupons"]),
        Mart("coupon_monthly", TABLE, coupons.coupon_monthly, ["raw.coupons"]),
        Mart("coupon_performance", TABLE, coupons.coupon_performance, ["raw.coupons"]),
        Mart(
            "member_activity",
            TABLE,
            partial(members.member_activity, as_of=as_of),
            [raw_members],
        ),
        Mart(
            "member_growth_monthly", TABLE, members.member_growth_monthly, [raw_members]
        ),
        Mart("members_by_city", TABLE, members.members_by_city, [raw_members]),
        Mart(
            "member_kpis",
            VIEW,
            partial(members.member_kpis_sql, as_of=as_of),
            [raw_members, raw_deal_uses],
        ),
        Mart("revenue_by_city", TABLE, members.revenue_by_city, ["mart.customer_360"]),
        Mart(
            "customer_types",
            TABLE,
            retention.customer_types,
            [raw_deal_uses],
            summaries=[_uses_by_customer],
        ),
        Mart(
            "revenue_monthly",
            TABLE,
            deals.revenue_monthly,
            [raw_deal_uses],
            summaries=[_uses_by_month],
        ),
        Mart("deal_performance", VIEW, deals.deal_performance_sql, [raw_deal_uses]),
        Mart(
            "revenue_by_segment",
            VIEW,
            deals.revenue_by_segment_sql,
            ["raw.till_sales", "raw.customer_segments"],
        ),
        Mart("social_kpis", TABLE, social.social_kpis, [raw_posts]),
        Mart("social_monthly", TABLE, social.social_monthly, [raw_posts]),
        Mart("social_by_platform", TABLE, social.social_by_platform, [raw_posts]),
        Mart("post_performance", VIEW, social.post_performance_sql, [raw_posts]),
        Mart(
            "post_type_performance", VIEW, social.post_type_performance_sql, [raw_posts]
        ),
        Mart("top_posts", TABLE, social.top_posts, [raw_posts]),
        Mart(
            "follower_range", TABLE, followers.follower_range, ["raw.follower_counts"]
        ),
        Mart("follower_snapshots", TABLE, lambda df: df, ["raw.follower_counts"]),
        Mart(
            "home_kpi_report",
            TABLE,
            _home_cards,
            [
                raw_deal_uses,
                raw_deal_uses,
                "staging.staged_newsletters",
                "raw.appointments",
            ],
            summaries=[_uses_by_month, _uses_by_customer],
        ),
    ]


def channel_daily_mart(period: Period) -> Mart:
    """Define the `channel_daily` table for a period. Its dependencies include the raw `web_events` table."""

    def build(*tables: DataFrame) -> DataFrame:
        return channels.channel_daily(
            dict(zip(channels.SOURCE_TABLES, tables, strict=True)), period
        )

    return Mart(
        "channel_daily",
        TABLE,
        build,
        [f"raw.{table}" for table in channels.SOURCE_TABLES],
    )


def refresh_channel_daily(warehouse: Warehouse, period: Period) -> DataFrame:
    """Build `channel_daily_mart`, overwriting any previous version, and return the table."""
    mart = channel_daily_mart(period)
    build_marts(warehouse, [mart])
    return warehouse.table(mart.full_name)


def get_raw_dependencies(marts: Sequence[Mart]) -> list[str]:
    """Return the sorted names of the raw tables that the marts read directly."""
    return sorted(
        {
            name.removeprefix("raw.")
            for mart in marts
            for name in mart.reads
            if name.startswith("raw.")
        }
    )


def refresh_marts(
    warehouse: Warehouse,
    as_of: date,
    extra_marts: Sequence[Mart] = (),
    *,
    only_stale: bool = False,
) -> list[Mart]:
    """Rebuild staging, the standard marts and then `extra_marts` from the raw tables, and return the rebuilt marts.

    With `only_stale`, a standard mart is skipped if the last complete refresh used the same `as_of`
    date and none of its upstream raw tables has changed since. `MONTHLY_TOTALS` is also refreshed
    if it exists in the warehouse.
    """
    marts = standard_marts(as_of)
    refresh_log = VersionedFolder(warehouse.root / "_refreshes")
    raw_tables = filter(
        warehouse.exists, (f"raw.{table}" for table in get_raw_dependencies(marts))
    )
    state = {name: warehouse.batches(name) for name in raw_tables}
    last_run = refresh_log.current()
    if only_stale and last_run and last_run.details["as_of"] == as_of.isoformat():
        marts = get_downstream_marts(
            marts,
            (
                name
                for name in state
                if state[name] != last_run.details["state"].get(name)
            ),
        )
    marts += extra_marts

    # Invalidate the saved state first: an incomplete refresh leaves a mix of old and new marts, so none can be skipped.
    refresh_log.draft(as_of=None).publish()
    build_marts(warehouse, marts)
    if warehouse.exists(MONTHLY_TOTALS):
        refresh_monthly_totals(warehouse)
    refresh_log.draft(as_of=as_of.isoformat(), state=state).publish()
    return marts


def get_downstream_marts(
    marts: Sequence[Mart], changed_names: Iterable[str]
) -> list[Mart]:
    """Return the marts that depend, directly or transitively, on any of the changed tables or views."""
    stale_names = set(changed_names)
    for mart in marts:
        if not stale_names.isdisjoint(mart.reads):
            stale_names.add(mart.full_name)
    return [mart for mart in marts if mart.full_name in stale_names]


def build_marts(warehouse: Warehouse, marts: Sequence[Mart]) -> None:
    """Rebuild marts in the given order, raising `MartError` on the first failure.

    Each table is written in the background as soon as its dependencies are available, but tables
    are published to readers in list order.
    """
    pending = [mart.full_name for mart in marts]
    if len(set(pending)) < len(pending):
        raise ValueError(f"marts must have different names: {pending}")
    futures = {}
    with ScratchFolder(warehouse.spark, "summaries") as scratch, JobPool(
        warehouse.spark
    ) as pool:
        inputs = _MartInputs(warehouse, scratch)
        for mart in marts:
            for table in marts:
                if (
                    table.kind == TABLE
                    and table.full_name not in futures
                    and set(table.reads).isdisjoint(pending)
                ):
                    futures[table.full_name] = pool.submit(
                        _write_draft, warehouse, table, inputs
                    )
            try:
                if unbuilt_dependencies := sorted(
                    set(mart.reads).intersection(pending)
                ):
                    raise ValueError(
                        f"it is listed before {unbuilt_dependencies}, which it reads"
                    )
                if mart.kind == TABLE:
                    warehouse.publish(mart.full_name, futures[mart.full_name].result())
                else:
                    warehouse.define_view(
                        mart.full_name, _build_mart_sql(warehouse, mart)
                    )
            except Exception as error:
                raise MartError(mart.name, error) from error
            pending.remove(mart.full_name)
            log.info("rebuilt %s %s", mart.kind, mart.full_name)


def describe_marts(warehouse: Warehouse, marts: Sequence[Mart]) -> DataFrame:
    """Return one row per `mart` with its `kind` and current `row_count`."""
    marts_df = create_local_df(
        warehouse.spark,
        [(mart.name, mart.kind) for mart in marts],
        "mart string, kind string",
    )
    return with_row_counts(
        marts_df, "mart", {mart.name: warehouse.table(mart.full_name) for mart in marts}
    )


def mart_health_check(warehouse: Warehouse) -> DataFrame:
    """Read one row from each mart view and return its `view_name`, an `ok` flag and any `error` message."""

    def check_view(name: str) -> tuple[str, bool, str | None]:
        view_name = name.removeprefix("mart.")
        try:
            warehouse.table(name).take(1)
        except SPARK_ERRORS as error:
            log.warning(
                "mart view %s is broken: %s", view_name, short_error_message(error)
            )
            return view_name, False, short_error_message(error)
        return view_name, True, None

    results = run_for_each(warehouse.spark, check_view, warehouse.names("mart", VIEW))
    return create_local_df(
        warehouse.spark, results, "view_name string, ok boolean, error string"
    )


def read_conformed(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a mart input, conforming known raw tables to their declared column names and types."""
    return warehouse.spark.sql(f"SELECT * FROM {_relation_sql(warehouse, name)}").drop(
        MONTH_FOLDER
    )


class _MartInputs:
    """Input reader for one build. The first thread to request a summary materializes it while the others block."""

    def __init__(self, warehouse: Warehouse, scratch: SharedPath):
        self._warehouse = warehouse
        self._scratch = scratch
        self._locks, self._stored = {}, {}

    def read(self, name: str, summary: Summary | None) -> DataFrame:
        if summary is None:
            return read_conformed(self._warehouse, name)
        with self._locks.setdefault((name, summary), threading.Lock()):
            if (name, summary) not in self._stored:
                self._stored[name, summary] = (self._scratch / uuid.uuid4().hex).hold(
                    summary(self.read(name, None))
                )
        return self._stored[name, summary]


def _relation_sql(warehouse: Warehouse, name: str) -> str:
    """Return the SQL relation for `read_conformed`: an identifier, or a subquery that conforms the schema."""
    table = name.removeprefix("raw.")
    stored_schema = warehouse.table(name).schema
    if table not in SCHEMAS or stored_schema == SCHEMAS[table]:
        return warehouse.identifier(name)
    return f"(SELECT {', '.join(conform_columns_sql(table, stored_schema))} FROM {warehouse.identifier(name)})"


def _build_mart_sql(warehouse: Warehouse, mart: Mart) -> str:
    return mart.build(*(_relation_sql(warehouse, name) for name in mart.reads))


def _write_draft(warehouse: Warehouse, mart: Mart, inputs: _MartInputs) -> Version:
    if mart.in_sql:
        df = warehouse.spark.sql(_build_mart_sql(warehouse, mart))
    else:
        df = mart.build(*starmap(inputs.read, zip_longest(mart.reads, mart.summaries)))
    return warehouse.write_draft(mart.full_name, df)
