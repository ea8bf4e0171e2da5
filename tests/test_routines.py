"""Tests for multi-stage updates and for resuming an interrupted erasure of lapsed customers. All data is synthetic."""

from datetime import date, datetime

import pytest

from retail_marts.plans import erasure
from retail_marts.queries import warehouse as jobs
from retail_marts.queries.catalog import all_queries, get_reference_sql
from retail_marts.queries.defaults import TODAY
from retail_marts.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    reopen_warehouse,
    stop,
    collect_tuples,
    write_table,
)


def test_marts_reflect_each_update_stage(spark, small_data):
    amount_casts = "REPLACE (discount::DECIMAL(18, 2) AS discount, revenue::DECIMAL(18, 2) AS revenue)"
    full_sql, late_sql = (
        jobs.IMPORT_DEAL_EXPORT_SQL.replace("deals_full", name)
        for name in ("deals_full", "deals_late")
    )
    social_sql = f"FROM ({jobs.APPEND_SOCIAL_EXPORTS_SQL}) WHERE export_name"
    stages = [
        {},
        {"members": jobs.MERGE_MEMBER_EXPORT_SQL},
        {
            "deal_uses": f"FROM deal_uses UNION ALL SELECT * {amount_casts} FROM ({late_sql})"
        },
        {
            "deal_uses": f"SELECT * {amount_casts} FROM ({full_sql})",
            "posts": f"{social_sql} = 'posts_full'",
            "follower_counts": f"{social_sql} = 'followers_full'",
        },
    ]
    metric_by_mart = {
        mart: metric
        for mart, metric in jobs.WATCHED_TOTALS.items()
        if mart != "home_kpi_report"
    }
    expected = []
    with connect_duckdb(small_data) as connection:
        for stage, update_queries in enumerate(stages):
            for table, query in update_queries.items():
                connection.execute(f"CREATE TABLE {table}_{stage} AS {query}")
            for table in update_queries:
                connection.execute(
                    f"CREATE OR REPLACE VIEW {table} AS FROM {table}_{stage}"
                )
            for mart, metric in metric_by_mart.items():
                totals_sql = f"SELECT count(*), sum({metric})::DOUBLE FROM ({get_reference_sql(all_queries()[mart])})"
                expected.append(
                    (stage, mart, *connection.sql(totals_sql).fetchall()[0])
                )
    actual = collect_tuples(jobs.update_and_refresh(spark, small_data))
    assert len(actual) == 36
    assert_same_rows([row for row in actual if row[1] in metric_by_mart], expected)


def test_resumed_erasure_removes_same_customers_from_all_tables(
    spark, warehouse, tmp_path, monkeypatch
):
    # Customer 1's only date is in members, 2 is one day short of lapsing, 3 has later web activity, and 4 has no date.
    signup_dates = {
        1: date(2024, 6, 29),
        2: date(2024, 6, 30),
        3: date(2020, 1, 1),
        4: None,
    }
    tables = {
        name.removeprefix("raw."): [{"customer_id": n} for n in signup_dates]
        for name in erasure.ACTIVITY_COLUMNS
    }
    tables["members"] = [
        {"customer_id": n, "signup_date": day} for n, day in signup_dates.items()
    ]
    tables["web_events"][2]["ts"] = datetime(2030, 1, 1)
    for table, rows in tables.items():
        write_table(tmp_path / "given" / f"{table}.parquet", table, rows)
    warehouse.attach_raw_tables(str(tmp_path / "given"), tables)

    def fail_after_publishing_members(
        self, name, draft, original_publish=Warehouse.publish
    ):
        if name == "raw.members" or not name.startswith("raw."):
            original_publish(self, name, draft)
        if name == "raw.members":
            stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", fail_after_publishing_members)
        erasure.erase_lapsed_customers(warehouse, TODAY)
    report_df = erasure.erase_lapsed_customers(reopen_warehouse(warehouse), TODAY)

    hard_delete_tables = ("members", "customer_segments")
    assert_same_rows(
        report_df,
        [
            (
                table,
                int(table in hard_delete_tables),
                int(table not in hard_delete_tables),
            )
            for table in tables
        ],
    )
    for table in tables:
        expected_ids = [(2,), (3,), (4,)] + [(None,)] * (
            table not in hard_delete_tables
        )
        assert_same_rows(
            warehouse.table(f"raw.{table}").select("customer_id"), expected_ids
        )
    warehouse_files = map(str, (tmp_path / "warehouse").rglob("*.parquet"))
    assert (
        spark.read.schema("customer_id long")
        .parquet(*warehouse_files)
        .filter("customer_id = 1")
        .isEmpty()
    )

    batches_before = [warehouse.batches(name) for name in erasure.ACTIVITY_COLUMNS]
    assert_same_rows(
        erasure.erase_lapsed_customers(warehouse, TODAY),
        [(table, 0, 0) for table in tables],
    )
    assert [
        warehouse.batches(name) for name in erasure.ACTIVITY_COLUMNS
    ] == batches_before
    assert warehouse.table("mart.customer_360").count() == 3
