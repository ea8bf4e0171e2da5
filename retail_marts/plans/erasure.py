"""Erase the ids of long-inactive customers while preserving revenue and activity totals."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, expr, isnull, when
from pyspark.sql.types import StructType

from retail_marts.concurrency import run_for_each
from retail_marts.functions.columns import not_null
from retail_marts.functions.frames import create_local_df, union_by_name
from retail_marts.operators.cleaning import conform_columns_sql
from retail_marts.plans.marts import (
    build_marts,
    get_downstream_marts,
    read_conformed,
    standard_marts,
)
from retail_marts.plans.monthly import MONTHLY_TOTALS, refresh_monthly_totals
from retail_marts.plans.updates import MEMBER_CHANGES
from retail_marts.sources.paths import ScratchFolder, SharedPath
from retail_marts.sources.versions import PUBLISH_MARKER_FILE, Version
from retail_marts.sources.warehouse import TABLE, Warehouse

log = logging.getLogger(__name__)

LAPSE_DAYS = 365
ERASURE_REPORT = "review.erasure_report"
# Maximum number of retries when another job modifies a table during the erasure.
MAX_REDRAFTS = 3

# Raw tables that contain customer ids, mapped to their activity date columns.
ACTIVITY_COLUMNS = {
    "raw.members": ("signup_date", "first_purchase", "last_purchase"),
    "raw.customer_segments": (),
    "raw.deal_uses": ("date",),
    "raw.appointments": ("date",),
    "raw.till_sales": (),
    "raw.web_events": ("ts",),
}
# Rows in these tables describe the customer and are deleted. Other tables keep the row with a null id.
ROWS_DELETED_FROM = ("raw.members", "raw.customer_segments", MEMBER_CHANGES)
# Identifying columns that are set to null in retained rows: the id and the original export line.
ERASED_COLUMNS = ("customer_id", "line")


class ErasureOvertakenError(RuntimeError):
    """Another job keeps modifying a table. Pause that job and rerun the erasure to resume with the same customers."""


def find_lapsed_customers(tables: Mapping[str, DataFrame], before: date) -> DataFrame:
    """Return each `customer_id` whose latest activity across all tables predates `before`. Undated ids are excluded."""
    activity_dfs = (
        tables[name].select(
            "customer_id", array_max(array(*date_columns)).cast("date").alias("day")
        )
        for name, date_columns in ACTIVITY_COLUMNS.items()
        if date_columns and "customer_id" in tables[name].columns
    )
    latest_df = (
        union_by_name(*activity_dfs)
        .filter(not_null("customer_id"))
        .groupBy("customer_id")
        .agg(F.max("day").alias("day"))
    )
    return latest_df.filter(col("day") < before).select("customer_id")


def erase_lapsed_customers(
    warehouse: Warehouse, as_of: date, days: int = LAPSE_DAYS
) -> DataFrame:
    """Erase customers inactive for more than `days` days; return `deleted_rows` and `erased_rows` per `table_name`.

    Covers the six raw tables in `ACTIVITY_COLUMNS` and every other stored table with a `customer_id`, such as
    streamed deal lines and rows quarantined by an import. All drafts are written before any is published,
    and the report, which contains no ids, references them. An interrupted run therefore resumes by erasing the
    same customers from the remaining tables. If one of those has since been updated, publishing its draft would
    lose the update, so the ids are recovered from the drafts and erased from the current version of every table.
    Tables without lapsed ids are not rewritten, and rewritten tables keep track of their appended batches.
    Downstream standard marts are rebuilt.

    The erasure is complete once `find_residual_folders` returns nothing. Malformed lines have no id and are not scanned.
    """
    if not _unpublished_drafts(warehouse):
        _write_drafts(warehouse, as_of, days)
    retries = 0
    while conflicting_tables := _publish_drafts(warehouse):
        if retries == MAX_REDRAFTS:
            raise ErasureOvertakenError(
                f"the erasure is incomplete, since {conflicting_tables} changed during each attempt"
            )
        log.warning(
            "%s changed since the erasure began, and will be erased from anew",
            conflicting_tables,
        )
        _write_drafts(warehouse, as_of, days, conflicting_tables)
        retries += 1

    stale_marts = get_downstream_marts(standard_marts(as_of), ACTIVITY_COLUMNS)
    build_marts(
        warehouse,
        [
            m
            for m in stale_marts
            if m.name == "customer_360" or warehouse.exists(m.full_name)
        ],
    )
    if warehouse.exists(MONTHLY_TOTALS):
        refresh_monthly_totals(warehouse)
    if residual_folders := find_residual_folders(warehouse):
        log.warning(
            "the erasure is complete once these older versions are deleted: %s",
            residual_folders,
        )
    return warehouse.table(ERASURE_REPORT)


def find_residual_folders(warehouse: Warehouse) -> list[str]:
    """Return the folders of old table versions that may still contain erased ids, for the retention job to delete."""
    erased_at = _read_last_erasure(warehouse)["erased_at"]

    def may_contain_erased_ids(folder: SharedPath) -> bool:
        if not (folder / PUBLISH_MARKER_FILE).exists():
            return True
        version = Version.read(folder)
        return _has_customer_id(version) and version.made_at < datetime.fromisoformat(
            erased_at
        )

    old_folders = warehouse.older_copies() if erased_at else []
    return [
        folder
        for folder in old_folders
        if may_contain_erased_ids(SharedPath(warehouse.spark, folder))
    ]


def _write_drafts(
    warehouse: Warehouse, as_of: date, days: int, conflicting_tables: Sequence[str] = ()
) -> None:
    """Write a draft of each affected table with the lapsed ids erased, then store the erasure report.

    Passing `conflicting_tables` resumes the last erasure: its customers are erased too, and its counts for
    the other tables carry over.
    """
    started_at = datetime.now(UTC).isoformat()
    drafts = {}
    recovered_id_dfs, previous_report = (
        (_recover_erased_ids(warehouse), warehouse.table(ERASURE_REPORT).collect())
        if conflicting_tables
        else ([], [])
    )
    previous_counts = {table: counts for table, *counts in previous_report}
    with ScratchFolder(warehouse.spark, "lapsed") as scratch:
        tables = {name: read_conformed(warehouse, name) for name in ACTIVITY_COLUMNS}
        lapsed_df = union_by_name(
            find_lapsed_customers(tables, as_of - timedelta(days)), *recovered_id_dfs
        ).distinct()
        lapsed_df = scratch.hold(lapsed_df).toDF("_lapsed_id")

        def erase_from_table(name: str) -> tuple[str, int, int]:
            # List the batches before reading, so that one appended during the rewrite is detected as a conflict.
            batches = warehouse.batches(name)
            stored_df = warehouse.table(name)
            table = name.removeprefix("raw.")
            if "customer_id" not in stored_df.columns:
                return table, 0, 0
            joined_df = stored_df.join(
                lapsed_df, _customer_id(stored_df) == col("_lapsed_id"), "left"
            )
            is_unaffected = isnull("_lapsed_id")
            should_delete = name in ROWS_DELETED_FROM
            if affected_count := joined_df.filter(~is_unaffected).count():
                masked_columns = {
                    column: when(is_unaffected, col(column))
                    for column in ERASED_COLUMNS
                    if column in stored_df.columns
                }
                draft_df = (
                    joined_df.filter(is_unaffected)
                    if should_delete
                    else joined_df.withColumns(masked_columns)
                ).drop("_lapsed_id")
                draft = warehouse.write_correction(name, draft_df)
                drafts[name] = {
                    "from": batches,
                    "folder": str(draft.folder),
                    "details": draft.details,
                }
            affected_count += (
                0 if name in conflicting_tables else sum(previous_counts.get(table, ()))
            )
            return (
                table,
                affected_count * should_delete,
                affected_count * (not should_delete),
            )

        counts = run_for_each(
            warehouse.spark, erase_from_table, _tables_to_search(warehouse, as_of)
        )
    report_df = create_local_df(
        warehouse.spark,
        counts,
        "table_name string, deleted_rows long, erased_rows long",
    )
    erased_at = started_at if drafts else _read_last_erasure(warehouse)["erased_at"]
    warehouse.replace(
        ERASURE_REPORT,
        report_df.coalesce(1),
        source={"drafts": drafts, "erased_at": erased_at},
    )


def _publish_drafts(warehouse: Warehouse) -> list[str]:
    """Publish the drafts whose tables are unchanged since the erasure read them, and return the remaining tables."""
    conflicting_tables = []
    for name, (draft, source_batches) in _unpublished_drafts(warehouse).items():
        if source_batches == warehouse.batches(name) and draft.folder.exists():
            warehouse.publish(name, draft)
        else:
            conflicting_tables.append(name)
    return conflicting_tables


def _recover_erased_ids(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield the ids removed by the last erasure. They are not stored, so each draft is diffed against its source."""

    def select_ids(df: DataFrame) -> DataFrame:
        return df.select(_customer_id(df).alias("customer_id")).dropna()

    for name, (draft, source_batches) in _drafts(warehouse).items():
        if draft.folder.exists() and (
            source_dfs := warehouse.read_batches(name, source_batches)
        ):
            yield union_by_name(*map(select_ids, source_dfs)).distinct().subtract(
                select_ids(warehouse.read_version(draft)).distinct()
            )


def _customer_id(rows: DataFrame) -> Column:
    (numeric_id_sql,) = conform_columns_sql(
        "members", rows.select("customer_id").schema
    )
    return expr(numeric_id_sql)


def _tables_to_search(warehouse: Warehouse, as_of: date) -> list[str]:
    rebuilt_marts = {mart.full_name for mart in standard_marts(as_of)}
    stored_tables = (
        name
        for layer in warehouse.layers()
        for name in warehouse.names(layer, TABLE)
        if name not in rebuilt_marts
    )
    return sorted(
        {
            *ACTIVITY_COLUMNS,
            *(
                name
                for name in stored_tables
                if _has_customer_id(warehouse.current_version(name))
            ),
        }
    )


def _has_customer_id(version: Version) -> bool:
    return "customer_id" in StructType.fromDDL(version.details["columns"]).names


def _read_last_erasure(warehouse: Warehouse) -> dict:
    """Return the last erasure's `drafts`, and `erased_at`, the start time of the last run that affected any rows."""
    if not warehouse.exists(ERASURE_REPORT):
        return {"drafts": {}, "erased_at": None}
    return warehouse.current_version(ERASURE_REPORT).source


def _drafts(warehouse: Warehouse) -> dict[str, tuple[Version, list[str]]]:
    """Map each table to its draft from the last erasure and that draft's source batches."""
    return {
        name: (
            Version(SharedPath(warehouse.spark, draft["folder"]), draft["details"]),
            draft["from"],
        )
        for name, draft in _read_last_erasure(warehouse)["drafts"].items()
    }


def _unpublished_drafts(warehouse: Warehouse) -> dict[str, tuple[Version, list[str]]]:
    """Return the unpublished drafts. A deleted draft counts if its table still has any of its source batches."""
    return {
        name: (draft, source_batches)
        for name, (draft, source_batches) in _drafts(warehouse).items()
        if not (draft.folder / PUBLISH_MARKER_FILE).exists()
        and (
            draft.folder.exists()
            or not set(source_batches).isdisjoint(warehouse.batches(name))
        )
    }
