"""Tests for customer erasure with concurrent writes from other jobs. All rows are synthetic."""

from datetime import date
from itertools import count

import pytest

from retail_marts.plans import erasure
from retail_marts.queries.defaults import TODAY
from retail_marts.sources.warehouse import Warehouse
from tests.support import (
    reopen_after_retention,
    assert_same_rows,
    make_df,
    stop,
    write_table,
)

LAPSED, ACTIVE, NEW = 1, 2, 3
TABLES = [name.removeprefix("raw.") for name in erasure.ACTIVITY_COLUMNS]


@pytest.fixture
def shop(warehouse, tmp_path) -> Warehouse:
    """Return a warehouse with a lapsed and an active customer in all six tables. Only `members` has dates."""
    signup_dates = {LAPSED: date(2020, 1, 1), ACTIVE: TODAY}
    for table in TABLES:
        rows = [
            {"customer_id": customer_id, "signup_date": day}
            for customer_id, day in signup_dates.items()
        ]
        write_table(tmp_path / "given" / f"{table}.parquet", table, rows)
    return warehouse.attach_raw_tables(str(tmp_path / "given"), TABLES)


def interrupt_erasure_at(table: str, warehouse: Warehouse) -> None:
    def publish_or_interrupt(self, name, draft, publish=Warehouse.publish):
        (stop if name == f"raw.{table}" else publish)(self, name, draft)

    def get_sorted_drafts(target_warehouse, get_drafts=erasure._drafts):
        return dict(sorted(get_drafts(target_warehouse).items()))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "publish", publish_or_interrupt)
        patch.setattr(erasure, "_drafts", get_sorted_drafts)
        erasure.erase_lapsed_customers(warehouse, TODAY)


def append_sales(warehouse: Warehouse, batch_id: str, *customer_ids: int) -> None:
    warehouse.append(
        "raw.till_sales",
        make_df(
            warehouse.spark, "till_sales", [{"customer_id": n} for n in customer_ids]
        ),
        batch_id,
    )


def assert_customer_ids(
    warehouse: Warehouse, table: str, *expected_ids: int | None
) -> None:
    assert_same_rows(
        warehouse.table(f"raw.{table}").select("customer_id"),
        [(customer_id,) for customer_id in expected_ids],
    )


def test_resumed_erasure_keeps_appended_rows_and_erases_their_lapsed_ids(shop):
    interrupt_erasure_at("till_sales", shop)
    assert_customer_ids(shop, "members", ACTIVE)
    append_sales(shop, "late", LAPSED, NEW)

    report = erasure.erase_lapsed_customers(reopen_after_retention(shop), TODAY)
    assert_customer_ids(shop, "till_sales", None, None, ACTIVE, NEW)
    assert shop.has_batch("raw.till_sales", "late")
    expected = dict.fromkeys(TABLES, (0, 1)) | {
        "members": (1, 0),
        "customer_segments": (1, 0),
        "till_sales": (0, 2),
    }
    assert_same_rows(
        report, [(table, *row_counts) for table, row_counts in expected.items()]
    )


def test_erasure_fails_on_repeated_write_conflicts_without_data_loss(shop, monkeypatch):
    batch_counter = count()

    def write_with_concurrent_append(self, name, df, write=Warehouse.write_correction):
        draft = write(self, name, df)
        if name == "raw.till_sales":
            append_sales(self, f"sale {next(batch_counter)}", NEW)
        return draft

    monkeypatch.setattr(erasure, "MAX_REDRAFTS", 1)
    with monkeypatch.context() as patch, pytest.raises(
        erasure.ErasureOvertakenError, match="till_sales"
    ):
        patch.setattr(Warehouse, "write_correction", write_with_concurrent_append)
        erasure.erase_lapsed_customers(shop, TODAY)
    erasure.erase_lapsed_customers(shop, TODAY)
    assert_customer_ids(shop, "till_sales", None, ACTIVE, NEW, NEW)
