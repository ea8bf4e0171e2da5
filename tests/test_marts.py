"""Tests for mart refreshes, health checks and dashboard snapshot publishing."""

import re
from dataclasses import replace
from datetime import date

import pytest

from retail_marts.cli import main
from retail_marts.concurrency import run_for_each
from retail_marts.plans import marts, snapshot
from retail_marts.plans.marts import Mart, MartError
from retail_marts.queries import warehouse as jobs
from retail_marts.queries.catalog import all_queries, get_reference_sql
from retail_marts.queries.defaults import SITE_PILOT, TODAY
from retail_marts.sources.paths import SharedPath
from retail_marts.sources.tables import MissingTableError, read_tables
from retail_marts.sources.warehouse import TABLE, VIEW
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    reopen_warehouse,
    fetch_sql_rows,
    stop,
    collect_tuples,
)

STANDARD_MARTS = {mart.name: mart for mart in marts.standard_marts(TODAY)}
REFERENCE_SQL = {
    name: get_reference_sql(query) for name, query in all_queries().items()
} | {"staged_newsletters": "FROM newsletters"}


def make_passthrough_mart(source: str, name: str) -> Mart:
    return Mart(name, TABLE, lambda df: df, [source])


def assert_all_match_reference_sql(spark, dfs_by_name, data_dir):
    run_for_each(
        spark,
        lambda name: assert_matches_sql(
            dfs_by_name[name], REFERENCE_SQL[name], data_dir
        ),
        dfs_by_name,
    )


def test_marts_match_reference_sql_after_second_refresh(spark, warehouse, awkward_data):
    warehouse.attach_raw_tables(
        awkward_data, marts.get_raw_dependencies(list(STANDARD_MARTS.values()))
    )
    marts.refresh_marts(warehouse, TODAY)
    refreshed_marts = marts.refresh_marts(reopen_warehouse(warehouse), TODAY)
    assert_all_match_reference_sql(
        spark,
        {mart.name: warehouse.table(mart.full_name) for mart in refreshed_marts},
        awkward_data,
    )


def test_deal_marts_share_two_scans_of_deal_uses(warehouse, empty_data, monkeypatch):
    tables_read = []
    original_read = marts.read_conformed
    monkeypatch.setattr(
        marts,
        "read_conformed",
        lambda store, name: tables_read.append(name) or original_read(store, name),
    )
    deal_marts = [
        marts.STAGED_NEWSLETTERS,
        *marts.get_downstream_marts(list(STANDARD_MARTS.values()), ["raw.deal_uses"]),
    ]
    marts.build_marts(
        warehouse.attach_raw_tables(empty_data, marts.get_raw_dependencies(deal_marts)),
        deal_marts,
    )
    assert tables_read.count("raw.deal_uses") == 2


def test_refresh_reports_all_marts_including_empty_ones(spark, empty_data):
    expected = [
        (name, mart.kind, len(fetch_sql_rows(REFERENCE_SQL[name], empty_data)))
        for name, mart in STANDARD_MARTS.items()
    ]
    assert_same_rows(jobs.refresh_marts(spark, empty_data), expected)
    assert [mart.kind for mart in STANDARD_MARTS.values()].count(VIEW) == 6 and len(
        STANDARD_MARTS
    ) == 23


def test_raw_appends_update_views_but_not_materialized_tables(spark, warehouse):
    warehouse.replace("raw.things", spark.range(2))
    count_sql = "SELECT count(*) AS n FROM {raw.things}"
    marts.build_marts(
        warehouse,
        [
            Mart.from_sql("frozen", TABLE, count_sql),
            Mart.from_sql("live", VIEW, count_sql),
        ],
    )
    warehouse.append("raw.things", spark.range(3), "more")
    assert (
        warehouse.table("mart.frozen").first().n,
        warehouse.table("mart.live").first().n,
    ) == (2, 5)


def test_refresh_stops_at_first_failure_and_completes_on_rerun(spark, warehouse):
    first, second, third = (
        make_passthrough_mart("raw.things", name)
        for name in ("first", "second", "third")
    )
    fourth = make_passthrough_mart("mart.second", "fourth")
    warehouse.replace("raw.things", spark.range(1))
    marts.build_marts(warehouse, [first, second, third, fourth])

    def get_row_counts() -> list[int]:
        return [
            warehouse.table(mart.full_name).count()
            for mart in (first, second, third, fourth)
        ]

    warehouse.replace("raw.things", spark.range(2))
    with pytest.raises(MartError, match="'second': simulated stop"):
        marts.build_marts(
            warehouse, [first, replace(second, build=stop), third, fourth]
        )
    assert get_row_counts() == [2, 1, 1, 1]
    marts.build_marts(reopen_warehouse(warehouse), [first, second, third, fourth])
    assert get_row_counts() == [2, 2, 2, 2]
    with pytest.raises(MartError, match="listed before"):
        marts.build_marts(warehouse, [fourth, second])


def test_health_check_reports_all_broken_views(spark, warehouse):
    warehouse.replace("raw.things", spark.range(1, 2).selectExpr("id", "id AS other"))
    select_exprs = {
        "a_lost_column": "other",
        "b_fails_on_data": "assert_true(id > 0) IS NULL AS fine",
        "c_sound": "id",
    }
    views = [
        Mart.from_sql(name, VIEW, f"SELECT {expr} FROM {{raw.things}}")
        for name, expr in select_exprs.items()
    ]
    marts.build_marts(warehouse, views)
    warehouse.replace("raw.things", spark.range(1))
    for restart in (False, True):
        missing_column, runtime_failure, healthy = marts.mart_health_check(
            reopen_warehouse(warehouse) if restart else warehouse
        ).collect()
        assert (missing_column.ok, runtime_failure.ok, healthy.ok, healthy.error) == (
            False,
            False,
            True,
            None,
        )
        assert (
            "`other`" in missing_column.error and "is not true" in runtime_failure.error
        )


def test_missing_saves_column_breaks_only_post_views(spark, awkward_data):
    results = jobs.mart_health_check(spark, awkward_data).collect()
    broken_views = {(row.stage, row.view_name) for row in results if not row.ok}
    assert len(results) == 10 and broken_views == {
        ("drifted", "post_performance"),
        ("drifted", "post_type_performance"),
    }
    assert all(bool(row.error) != row.ok for row in results)


def test_snapshot_is_replaced_atomically(
    spark, tmp_path, awkward_data, empty_data, monkeypatch
):
    snapshot_dir = str(tmp_path / "snapshot")

    def publish(data_dir: str) -> list[tuple]:
        tables = read_tables(spark, data_dir, *snapshot.SOURCE_TABLES)
        return collect_tuples(
            snapshot.publish_snapshot(tables, TODAY, SITE_PILOT, snapshot_dir)
        )

    first_manifest = publish(empty_data)
    assert len(first_manifest) == 38 and ("deal_performance", 0, 6) in first_manifest
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(snapshot.web, "web_devices", stop)
        publish(awkward_data)
    assert_same_rows(snapshot.snapshot_manifest(spark, snapshot_dir), first_manifest)

    manifest = publish(awkward_data)
    assert all(
        row_count == len(fetch_sql_rows(REFERENCE_SQL[name], awkward_data))
        for name, row_count, _ in manifest
    )
    assert_all_match_reference_sql(
        spark, snapshot.read_snapshot(spark, snapshot_dir), awkward_data
    )


def test_snapshot_error_names_missing_source_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="source table 'deal_uses' is missing"):
        jobs.dashboard_snapshot(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        snapshot.read_snapshot(spark, str(tmp_path))


def test_snapshot_scans_deal_uses_twice_and_supports_lists(
    spark, tmp_path, small_data, monkeypatch, capsys
):
    snapshot_dir = str(tmp_path / "snapshot")
    scans = []
    original_hold = SharedPath.hold

    def record_scans_and_hold(self, df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans.extend(
            re.findall(r"Relation \[customer_id#\w+,date#\w+,pricing_code#", plan)
        )
        return original_hold(self, df)

    monkeypatch.setattr(SharedPath, "hold", record_scans_and_hold)
    tables = read_tables(spark, small_data, *snapshot.SOURCE_TABLES)
    manifest_df = snapshot.publish_snapshot(
        tables, TODAY, SITE_PILOT, snapshot_dir, lists=["coupons", "deal_performance"]
    )
    assert manifest_df.count() == 40 and len(scans) == 2

    drill_down_df = snapshot.read_list(
        spark, snapshot_dir, "coupons", coupon_code="HELLO-05"
    )
    assert_matches_sql(
        drill_down_df.selectExpr("date", "redeemed", "double(revenue)"),
        REFERENCE_SQL["coupon_daily"],
        small_data,
    )
    dates = [row.date or date.max for row in drill_down_df.collect()]
    assert dates == sorted(dates)
    assert (
        main(
            [
                "show-list",
                snapshot_dir,
                "coupons",
                "--where",
                "coupon_code=HELLO-05",
                "--rows",
                "2",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("HELLO-05") == 2
    assert main(["show-list", snapshot_dir, "newsletters"]) == 1
