"""Tests for previewing the changes from loading a full export. All test data is synthetic."""

from datetime import date

from retail_marts.cli import main
from tests.support import make_df, write_csv

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_preview_command_fails_when_max_removed_is_exceeded(spark, warehouse, tmp_path):
    warehouse.replace(
        "raw.newsletters",
        make_df(spark, "newsletters", [{"date": JANUARY, "sent": n} for n in range(4)]),
    )
    export_path = write_csv(tmp_path / "recent", "dispatched", "1", "2", "3")
    command = [
        "preview",
        str(warehouse.root),
        export_path,
        "newsletters",
        "--max-removed",
    ]
    assert (main([*command, "25"]), main([*command, "24"])) == (0, 1)
