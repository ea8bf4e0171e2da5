"""Tests for physical plan properties that determine whether a report scales on a large cluster."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from retail_marts.operators import journeys
from retail_marts.queries import (
    appointments,
    coupons,
    deals,
    members,
    newsletters,
    pilot,
    quality,
    social,
    web,
)
from retail_marts.queries.catalog import all_queries
from retail_marts.sources.tables import read_table

REPORT_MODULES = (
    appointments,
    coupons,
    deals,
    members,
    newsletters,
    pilot,
    quality,
    social,
    web,
)
REPORTS = {
    name: query
    for name, query in all_queries().items()
    if inspect.getmodule(query) in REPORT_MODULES
}
JOURNEYS = [
    journeys.ordered_session_funnel,
    journeys.purchase_attribution,
    journeys.landing_pages,
]
JOURNEYS += [journeys.page_moves, journeys.source_moves]

# Skewed keys: a single value may cover a third of a table. The kiosk browser has one session that never ends.
SKEWED_GROUPING_KEYS = [{"user_id", "period", "session_no"}]
SKEWED_GROUPING_KEYS += [
    {key}
    for key in (
        "customer_id",
        "platform",
        "date",
        "city",
        "service",
        "source",
        "device",
    )
]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_unreduced_shuffles(plan: str) -> list[str]:
    """Return the Exchange nodes that are fed by a file scan with no aggregate or top-k in between."""
    shuffles, ancestors = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            (level, ancestor) for level, ancestor in ancestors if level < depth
        ]
        if node.startswith("FileScan"):
            for _, ancestor in reversed(ancestors):
                if re.match(r"\w*Aggregate|TakeOrdered", ancestor):
                    break
                if ancestor.startswith("Exchange"):
                    shuffles.append(ancestor)
        ancestors.append((depth, node))
    return shuffles


def assert_plan_scales(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    for shuffle in find_unreduced_shuffles(plan):
        shuffle_keys = set(re.findall(r"(\w+)#\d+", shuffle))
        assert not any(
            shuffle_keys <= skewed_keys for skewed_keys in SKEWED_GROUPING_KEYS
        ), f"a hot group meets in one task: {shuffle}"


@pytest.fixture(autouse=True)
def as_if_all_tables_were_large(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_single_partition_and_skewed_shuffles(spark, small_data, name):
    assert_plan_scales(REPORTS[name](spark, small_data))


@pytest.mark.parametrize("analysis", JOURNEYS)
def test_journey_analyses_avoid_skewed_per_browser_sorts(spark, small_data, analysis):
    assert_plan_scales(analysis(read_table(spark, small_data, "web_events")))


@pytest.mark.parametrize("window", ["PARTITION BY user_id ORDER BY ts", "ORDER BY ts"])
def test_plan_check_detects_skewed_or_unpartitioned_window(spark, small_data, window):
    with pytest.raises(AssertionError, match="one task"):
        assert_plan_scales(
            read_table(spark, small_data, "web_events").selectExpr(
                f"lag(ts) OVER ({window})"
            )
        )


def test_parquet_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "EqualTo(coupon_code,HELLO-05)" in get_physical_plan(
        coupons.coupon_daily(spark, small_data)
    )
    for report in (web.web_daily, pilot.pilot_daily):
        plan = get_physical_plan(report(spark, small_data))
        assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
        assert (
            "ReadSchema: struct<ts:timestamp_ntz,user_id:bigint,device:string>" in plan
        )


@pytest.mark.parametrize("report", [social.top_posts, social.post_performance])
def test_row_numbering_does_not_copy_range_boundaries_into_every_row(
    spark, small_data, report
):
    plan = get_physical_plan(report(spark, small_data))
    assert "hashpartitioning(key_range" in plan and "AS cuts" not in plan
