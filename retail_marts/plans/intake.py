"""Incremental ingestion from a growing inbox: each export is applied once, and the latest full export takes precedence.

The only state shared between runs is the warehouse, whose ledgers record what has been applied. An export
left in the inbox therefore cannot restore rows that have since been replaced, or customers who were erased.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from retail_marts.concurrency import run_for_each
from retail_marts.functions.frames import create_local_df, union_by_name
from retail_marts.plans import imports, updates
from retail_marts.plans.imports import ProfiledExport
from retail_marts.plans.ledger import Ledger
from retail_marts.plans.marts import (
    Mart,
    mart_health_check,
    read_conformed,
    refresh_marts,
)
from retail_marts.sources.csv_export import (
    APPEND,
    LOAD_MODES,
    MERGE,
    REPLACE,
    CsvExport,
    ExportError,
)
from retail_marts.sources.paths import scratch_scope
from retail_marts.sources.tables import MissingTableError
from retail_marts.sources.warehouse import SchemaMismatchError, Warehouse

log = logging.getLogger(__name__)

KNOWN = "known"
REFUSED = "refused"
OUTDATED = "outdated"
APPLIED = "applied"


@dataclass(frozen=True)
class ExportOutcome:
    """The result of processing an export. `status` is the first match below; only `APPLIED` modifies a table.

    - `KNOWN`: already applied under the same name, with the same records in the same order.
    - `REFUSED`: unreadable, empty or incompatible with the target table; see `reason`.
    - `OUTDATED`: a full export superseded by a later export that has already been applied to its table.
    - `APPLIED`: all other exports.
    """

    export_name: str
    target_table: str
    status: str
    reason: str | None = None


@dataclass(frozen=True)
class InboxReport:
    """The result of `process_inbox`.

    `exports` lists each `ExportOutcome` with its table's `table_rows` and `table_customers` at the end of the run.
    `health` is the `mart_health_check` result. `older_copies` lists the folders of replaced tables from earlier runs.
    """

    exports: DataFrame
    health: DataFrame
    older_copies: list[str]


def process_inbox(
    warehouse: Warehouse,
    inbox: Sequence[CsvExport],
    as_of: date,
    extra_marts: Sequence[Mart] = (),
) -> InboxReport:
    """Apply the new exports in the inbox and refresh stale marts.

    Exports are ordered by `received` date, then by name; those without a date come last, in input order.
    Intermediate table versions that this run both wrote and replaced are deleted. Replaced versions from earlier
    runs may still have readers, so they are only reported, for the retention job. Safe to rerun after an interruption.
    """
    sorted_exports = sorted(
        inbox,
        key=lambda export: (
            (export.received, export.name) if export.received else (date.max, "")
        ),
    )
    with warehouse.dropping_interim_versions():
        outcomes = apply_exports(warehouse, sorted_exports)
        refresh_marts(warehouse, as_of, extra_marts, only_stale=True)
    if older_copies := warehouse.older_copies():
        log.warning("these older copies of tables remain: %s", older_copies)

    sizes = _table_sizes(warehouse, {export.table for export in inbox})
    outcomes_df = create_local_df(
        warehouse.spark,
        [
            (*astuple(outcome), *sizes.get(outcome.target_table, (None, None)))
            for outcome in outcomes
        ],
        "export_name string, target_table string, status string, reason string, table_rows long, table_customers long",
    )
    return InboxReport(outcomes_df, mart_health_check(warehouse), older_copies)


@scratch_scope()
def apply_exports(
    warehouse: Warehouse,
    exports: Sequence[CsvExport],
    outdated_by: Collection[str] = LOAD_MODES,
) -> list[ExportOutcome]:
    """Apply each export according to its `load_mode`, atomically and at most once. Tables are processed concurrently.

    `exports` must be ordered oldest first. A full export is superseded by any already applied export later in the
    list, and by any export from an earlier run that was received later and whose load mode is in `outdated_by`.
    """
    with warehouse.dropping_interim_versions():
        outcomes_per_table = run_for_each(
            warehouse.spark,
            lambda table_exports: _apply_sequentially(
                warehouse, table_exports, outdated_by
            ),
            imports.group_by_table(exports),
        )
    return [outcome for outcomes in outcomes_per_table for outcome in outcomes]


def _apply_sequentially(
    warehouse: Warehouse, exports: Sequence[CsvExport], outdated_by: Collection[str]
) -> list[ExportOutcome]:
    ledger = Ledger(warehouse, f"raw.{exports[0].table}")
    profiles = imports.profile_exports(ledger, _with_all_date_columns(ledger, exports))
    already_applied = [
        isinstance(profile, ProfiledExport) and bool(ledger.find(profile.entry()))
        for profile in profiles
    ]

    def process_export(index: int, profile: ProfiledExport | ExportError) -> str:
        if isinstance(profile, ExportError):
            raise profile
        if already_applied[index] or ledger.find(profile.entry()):
            return KNOWN
        is_superseded = any(already_applied[index:]) or ledger.has_later(
            profile.entry(), outdated_by
        )
        if profile.export.load_mode == REPLACE and is_superseded:
            return OUTDATED
        _apply_export(ledger, profile)
        return APPLIED

    outcomes = []
    for index, (export, profile) in enumerate(zip(exports, profiles, strict=True)):
        try:
            outcomes.append(
                ExportOutcome(export.name, export.table, process_export(index, profile))
            )
            log.info("%s: %s", export.name, outcomes[-1].status)
        except (ExportError, MissingTableError, SchemaMismatchError) as error:
            outcomes.append(
                ExportOutcome(export.name, export.table, REFUSED, str(error))
            )
            log.warning("refused %s: %s", export.name, error)
    return outcomes


def _apply_export(ledger: Ledger, profiled: ProfiledExport) -> None:
    export = profiled.export
    updates.reject_reordered_duplicate(ledger, profiled)
    if export.load_mode == REPLACE:
        imports.import_profiled(ledger, profiled)
    elif export.load_mode == MERGE:
        updates.merge_profiled(ledger, profiled)
    elif export.load_mode != APPEND:
        raise ExportError(
            f"export '{export.name}' has the load mode '{export.load_mode}', not one of {LOAD_MODES}"
        )
    elif export.table == "deal_uses":
        updates.append_late_profiled(ledger, profiled)
    else:
        updates.validate_and_append(ledger, profiled)


def _with_all_date_columns(
    ledger: Ledger, exports: Sequence[CsvExport]
) -> list[CsvExport]:
    """Set `date_columns` on append and merge exports to those of the stored table and of all `exports`.

    These exports are parsed using the table's date columns, which a preceding full export may change.
    """
    stored_dtypes = (
        ledger.warehouse.table(ledger.table).dtypes
        if ledger.warehouse.exists(ledger.table)
        else []
    )
    date_columns = [name for name, data_type in stored_dtypes if data_type == "date"]
    date_columns += [name for export in exports for name in export.date_columns]
    return [
        (
            export
            if export.load_mode == REPLACE
            else replace(export, date_columns=date_columns)
        )
        for export in exports
    ]


def _table_sizes(
    warehouse: Warehouse, tables: Collection[str]
) -> dict[str, tuple[int, int | None]]:
    """Return the row count of each existing raw table, and its distinct customer count if it has a `customer_id`."""

    def count_rows_and_customers(table: str) -> DataFrame:
        df = read_conformed(warehouse, f"raw.{table}")
        customer_count = (
            count_distinct("customer_id") if "customer_id" in df.columns else lit(None)
        )
        return df.agg(
            lit(table).alias("table"),
            count("*").alias("rows"),
            customer_count.alias("customers"),
        )

    size_dfs = [
        count_rows_and_customers(table)
        for table in tables
        if warehouse.exists(f"raw.{table}")
    ]
    return (
        {
            table: (row_count, customer_count)
            for table, row_count, customer_count in union_by_name(*size_dfs).collect()
        }
        if size_dfs
        else {}
    )
