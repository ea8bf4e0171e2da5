"""In-process CLI tests. All input files are synthetic."""

from datetime import date

import pytest

from retail_marts.cli import main
from retail_marts.sources.warehouse import Warehouse
from tests.support import reopen_after_retention, fetch_sql_rows, write_csv, write_table


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Where the members live." in capsys.readouterr().out


def test_query_accepts_parameters_as_options(spark, small_data, tmp_path):
    output_path = str(tmp_path / "pages")
    options = [
        "--period",
        "2025-05-01..2025-05-31",
        "--n",
        "3",
        "--output",
        output_path,
    ]
    assert main(["query", "web_top_pages", small_data, *options]) == 0
    assert sorted(
        row.position for row in spark.read.parquet(output_path).collect()
    ) == [1, 2, 3]


def test_warehouse_persists_across_commands(
    spark, small_data, tmp_path, capsys, caplog
):
    root = str(tmp_path / "warehouse")
    as_of_args = ["--as-of", "2025-06-30"]
    (tmp_path / "sale_count.sql").write_text(
        "SELECT count(*) AS sales FROM {raw.till_sales} WHERE customer_id = -77"
    )
    assert main(["attach", root, small_data]) == 0

    sales_csv = write_csv(tmp_path / "sales.csv", "customer_id;revenue", "-77;1,5")
    assert (
        main(
            [
                "append",
                root,
                sales_csv,
                "till_sales",
                "--extra-view",
                str(tmp_path / "sale_count.sql"),
                *as_of_args,
            ]
        )
        == 0
    )
    assert main(["show", root, "mart.sale_count"]) == 0
    assert "|    1|" in capsys.readouterr().out

    assert (
        main(
            [
                "merge",
                root,
                write_csv(tmp_path / "delta.csv", "customer_id;city", "-77;Newtown"),
                "members",
            ]
        )
        == 0
    )
    assert (
        Warehouse(spark, root)
        .table("raw.members")
        .filter("customer_id = -77")
        .first()
        .city
        == "Newtown"
    )

    schema_drift_csv = write_csv(tmp_path / "drifted.csv", "revenue", "2")
    assert main(["import", root, schema_drift_csv, "till_sales", "--no-refresh"]) == 0
    assert main(["check", root]) == 1
    assert main(["import", root, str(tmp_path / "absent.csv"), "posts"]) == 1
    assert (
        "revenue_by_segment is broken" in caplog.text
        and "missing or unreadable" in caplog.text
    )


def test_stream_processes_pending_landing_files(spark, tmp_path, capsys):
    row = {"seq": 1, "date": date(2025, 6, 1), "platform": "kite", "followers": 4321}
    write_table(tmp_path / "landing" / "first.parquet", "follower_counts", [row])
    assert (
        main(["stream", "followers", str(tmp_path / "landing"), str(tmp_path / "job")])
        == 0
    )
    assert "4321" in capsys.readouterr().out


def test_validates_inbox_and_imports_backlog(spark, awkward_data, tmp_path):
    root = str(tmp_path / "warehouse")
    assert main(["validate", root, awkward_data]) == 0
    assert main(["backlog", root, awkward_data, "--no-refresh"]) == 1
    assert Warehouse(spark, root).names("raw") == [
        "raw.deal_uses",
        "raw.newsletters",
        "raw.posts",
    ]
    assert Warehouse(spark, root).names("review") == ["review.malformed_lines"]


def test_reports_are_printed_in_display_order(spark, small_data, capsys):
    ranking_sql = "SELECT pricing_code FROM deal_uses WHERE pricing_code <> '' GROUP BY 1, category ORDER BY sum(revenue) DESC"
    assert main(["query", "deal_performance", small_data, "--rows", "3"]) == 0
    printed_codes = [
        line.split("|")[1].strip() for line in capsys.readouterr().out.splitlines()[3:6]
    ]
    assert printed_codes == [
        code.strip() for (code,) in fetch_sql_rows(ranking_sql, small_data)[:3]
    ]


def test_updates_refresh_dependent_marts(spark, empty_data, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    header = "customer_id;date;pricing_code;deal;discount;revenue;category"
    deals_csv = write_csv(
        tmp_path / "deals.csv",
        header,
        "7;5-1-2025;A;a;-1;20;x",
        "7;5-2-2025;A;a;-1;1;x",
    )
    assert main(["attach", root, empty_data]) == 0
    assert main(["import", root, deals_csv, "deal_uses", "--date-columns", "date"]) == 0
    assert (
        len(list(tmp_path.glob("warehouse/raw/deal_uses/*/*/stored_month=2025-*"))) == 2
    )

    assert (
        main(
            [
                "late-deals",
                root,
                write_csv(tmp_path / "late.csv", header, "7;6-1-2025;A;a;-1;19,95;x"),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "merge",
                root,
                write_csv(tmp_path / "delta.csv", "customer_id;city", "7;Newtown"),
                "members",
            ]
        )
        == 0
    )
    for mart, expected in {
        "monthly_totals": "39.95",
        "revenue_monthly": "39.95",
        "revenue_by_city": "40.95",
    }.items():
        capsys.readouterr()
        assert main(["show", root, f"mart.{mart}"]) == 0
        assert expected in capsys.readouterr().out
    assert len(Warehouse(spark, root).history("mart.social_kpis")) == 1


def test_update_erase_and_channel_daily_run_on_same_warehouse(
    spark, small_data, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    as_of_args = ["--as-of", "2025-06-30"]
    assert (
        main(["attach", root, small_data])
        == main(["attach", root, small_data, "--tables", "web_events"])
        == 0
    )
    assert main(["update", root, small_data, *as_of_args]) == 0

    def get_member_count_and_revenue() -> tuple[int, float]:
        warehouse = Warehouse(spark, root)
        total_revenue = (
            warehouse.table("mart.monthly_totals").selectExpr("sum(revenue)").first()[0]
        )
        return warehouse.table("mart.customer_360").count(), total_revenue

    members_before, revenue_before = get_member_count_and_revenue()
    assert main(["erase", root, *as_of_args]) == 1
    assert "raw/members/v00000002" in capsys.readouterr().out
    reopen_after_retention(Warehouse(spark, root))
    assert (
        main(["erase", root, *as_of_args])
        == main(["channel-daily", root, "2025-06-01..2025-06-07"])
        == 0
    )
    members_after, revenue_after = get_member_count_and_revenue()
    assert members_after < members_before and revenue_after == pytest.approx(
        revenue_before
    )
    assert Warehouse(spark, root).table("mart.channel_daily").count() == 7
