"""End-to-end tests for incremental inbox runs and erasure in a populated warehouse. Rows written here are synthetic."""

from datetime import date

from retail_marts.cli import main
from retail_marts.plans import erasure, intake, marts
from retail_marts.queries import warehouse as jobs
from retail_marts.queries.defaults import TODAY
from retail_marts.queries.shared_sql import INBOX
from retail_marts.sources.warehouse import Warehouse
from tests.support import assert_same_rows, connect_duckdb, collect_tuples, write_table

RAW_TABLES = [*marts.get_raw_dependencies(marts.standard_marts(TODAY)), "web_events"]
DEAL_HEADER = "customer_id;date;pricing_code;deal;discount;revenue;category"


def make_deal_line(customer_id: int, day: str, revenue: object) -> str:
    return f"{customer_id};{day};A;a;-1;{revenue};x"


def test_inbox_runs_before_and_after_erasure_match_individual_jobs(
    spark, small_data, monkeypatch
):
    calls = []
    original_process_inbox = intake.process_inbox
    monkeypatch.setattr(
        intake,
        "process_inbox",
        lambda *args: calls.append(args) or original_process_inbox(*args),
    )
    actual = collect_tuples(jobs.process_export_inbox(spark, small_data))

    refused_exports = {
        "deals_empty",
        "followers_blank",
        "coupons_batch_3",
        "coupons_batch_4",
        "coupons_batch_5",
    }
    full_sql, late_sql = (
        jobs.IMPORT_DEAL_EXPORT_SQL.replace("deals_full", name)
        for name in ("deals_full", "deals_late")
    )
    update_queries = {
        "deal_uses": f"FROM ({full_sql}) UNION ALL FROM ({late_sql})",
        "members": jobs.MERGE_MEMBER_EXPORT_SQL,
        "appointments": f"SELECT *, unnest(range(copies)) FROM ({jobs.MERGE_APPOINTMENT_REEXPORT_SQL})",
    }
    with connect_duckdb(small_data) as connection:
        exports = connection.sql(
            "SELECT export_name, target_table, load_mode, received FROM export_files"
        ).fetchall()
        counts_relation = connection.sql(
            f"WITH {INBOX} SELECT export_name, count_if(is_record) FROM lines GROUP BY 1"
        )
        record_counts = dict(counts_relation.fetchall())
        coupon_count = (
            connection.sql("SELECT count(*) FROM coupons").fetchall()[0][0]
            + record_counts["coupons_batch_2"]
        )
        first_run_counts = {
            table: (record_counts[name], None)
            for name, table, *_ in exports
            if name.endswith("_full")
        }
        first_run_counts["coupons"] = coupon_count, None
        for table, query in update_queries.items():
            connection.execute(f"CREATE TABLE new_{table} AS {query}")
            connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM new_{table}")
            first_run_counts[table] = connection.sql(
                f"SELECT count(*), count(DISTINCT customer_id) FROM {table}"
            ).fetchall()[0]
        erasure_sql = f"SELECT table_name, sum(row_count), count(customer_id) FROM ({jobs.ERASE_LAPSED_CUSTOMERS_SQL})"
        second_run_counts = first_run_counts | {
            table: counts
            for table, *counts in connection.sql(f"{erasure_sql} GROUP BY 1").fetchall()
        }
        second_run_counts["coupons"] = (
            coupon_count + record_counts["coupons_batch_1"],
            None,
        )

    expected = []
    for name, table, mode, received in exports:
        if received >= date(2025, 7, 2):
            expected.append(
                (
                    1,
                    name,
                    table,
                    "refused" if name in refused_exports else "applied",
                    *first_run_counts[table],
                )
            )
            expected.append(
                (
                    2,
                    name,
                    table,
                    "refused" if name in refused_exports else "known",
                    *second_run_counts[table],
                )
            )
        else:
            expected.append(
                (
                    2,
                    name,
                    table,
                    "outdated" if mode == "replace" else "applied",
                    *second_run_counts[table],
                )
            )
    assert_same_rows(actual, expected)

    warehouse = calls[-1][0]
    batches_before = {
        name: warehouse.batches(name)
        for layer in warehouse.layers()
        for name in warehouse.names(layer)
    }
    third_run = original_process_inbox(*calls[-1])
    assert {name: warehouse.batches(name) for name in batches_before} == batches_before
    assert {row.status for row in third_run.exports.collect()} == {
        "known",
        "refused",
        "outdated",
    }
    assert set(erasure.find_residual_folders(warehouse)) < set(third_run.older_copies)
    assert (
        warehouse.table("mart.customer_360").count() == second_run_counts["members"][1]
    )


def test_inbox_command_preserves_sub_cent_precision_in_marts(
    spark, empty_data, tmp_path
):
    exports = {
        "uses": (
            "deal_uses",
            "append",
            DEAL_HEADER,
            [make_deal_line(n, "5-6-2025", "1,234") for n in range(10)],
        ),
        "people": (
            "members",
            "merge",
            "customer_id;city",
            [f"{n};Newtown" for n in range(10)],
        ),
    }
    common_fields = {"received": date(2025, 7, 1), "sep": ";", "date_columns": []}
    files = [
        {
            "export_name": name,
            "target_table": table,
            "load_mode": mode,
            "header": header,
            **common_fields,
        }
        for name, (table, mode, header, _) in exports.items()
    ]
    lines = [
        {"export_name": name, "line": line}
        for name, (*_, raw_lines) in exports.items()
        for line in raw_lines
    ]
    write_table(tmp_path / "inbox" / "export_files.parquet", "export_files", files)
    numbered_lines = [
        {"line_id": line_id, **line} for line_id, line in enumerate(lines)
    ]
    write_table(
        tmp_path / "inbox" / "export_lines.parquet", "export_lines", numbered_lines
    )

    root = str(tmp_path / "warehouse")
    assert (
        main(["attach", root, empty_data])
        == main(["inbox", root, str(tmp_path / "inbox")])
        == 0
    )
    warehouse = Warehouse(spark, root)
    assert collect_tuples(warehouse.table("mart.revenue_by_city")) == [
        ("Newtown", 10, 12.34, 1.23, 1)
    ]
    assert warehouse.table("mart.revenue_monthly").first().revenue == 12.34
