"""Tests for full imports of CSV exports. All test data is synthetic, including the malformed lines."""

import gzip
from datetime import date

import pytest
from retail_marts.plans import imports
from tests.support import assert_same_rows, make_df, stop, collect_tuples


def make_inbox_dfs(spark, header: str, lines: dict[int, str]):
    metadata = {
        "export_name": "e",
        "target_table": "posts",
        "received": date(2025, 7, 1),
        "date_columns": [],
    }
    return (
        make_df(spark, "export_files", [{**metadata, "sep": ";", "header": header}]),
        make_df(
            spark,
            "export_lines",
            [
                {"export_name": "e", "line_id": n, "line": line}
                for n, line in lines.items()
            ],
        ),
    )


def test_malformed_lines_are_quarantined(spark, warehouse):
    lines = dict(enumerate(["1;2;", '"1;2";3', "1;2;3;4", " ;;note", "1;2;"]))
    report_df = imports.validate_exports(
        warehouse, *make_inbox_dfs(spark, "a;b;", lines)
    )
    assert collect_tuples(report_df) == [("e", 2, 1, 5, 1, 1, 1, 2, 1, True)]
    malformed_df = warehouse.table(imports.MALFORMED_LINES)
    assert_same_rows(
        malformed_df, [("e", 1, "short", lines[1]), ("e", 2, "long", lines[2])]
    )
