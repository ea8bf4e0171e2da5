"""Incremental loads that append or merge an export into a raw table without adding or removing columns.

Each job records its export in the table's ledger and is idempotent, so it can be rerun after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from retail_marts.concurrency import run_for_each
from retail_marts.functions.columns import null_safe_isin, month_start, quoted
from retail_marts.functions.parsing import parse
from retail_marts.operators import merging
from retail_marts.operators.cleaning import align_to_schema, resolve_lossless_type
from retail_marts.plans.imports import (
    ProfiledExport,
    profile_export,
    profile_exports,
    with_load_position,
)
from retail_marts.plans.ledger import Ledger
from retail_marts.plans.marts import Mart, refresh_marts
from retail_marts.plans.monthly import DEAL_USES, MONTHLY_TOTALS, refresh_months
from retail_marts.sources.csv_export import (
    APPEND,
    FILE_ORDER,
    MERGE,
    CsvExport,
    ExportError,
)
from retail_marts.sources.paths import scratch_scope
from retail_marts.sources.tables import DATE, LOAD_POSITION_COLUMNS, WHOLE, columns
from retail_marts.sources.warehouse import SchemaMismatchError, Warehouse

log = logging.getLogger(__name__)

REJECTED_MEMBERS = "review.rejected_members"
MEMBER_CHANGES = "review.member_changes"
ADDED_BOOKINGS = "review.added_bookings"


@dataclass(frozen=True)
class AppendResult:
    """Outcome of an append: 'appended' or 'already_appended' with its `batch`, or 'refused' with a `reason`."""

    export_name: str
    status: str
    reason: str | None = None
    batch: str | None = None


def append_export(warehouse: Warehouse, export: CsvExport) -> AppendResult:
    """Append all records of an export, or none if its column names, column order or value types do not match.

    An export is appended only once, even if its table has since been replaced or had rows deleted. Different
    records under the same name count as a new export; see `reject_reordered_duplicate` for reordered records.
    Amounts keep their full decimal scale. Posts and follower counts arrive without IDs and are assigned
    sequential IDs after the table's current maximum; their invalid dates become null.
    """
    return append_exports(warehouse, [export])[0]


@scratch_scope()
def append_exports(
    warehouse: Warehouse, exports: Sequence[CsvExport]
) -> list[AppendResult]:
    """Append multiple exports as in `append_export`, reading them concurrently and preserving their order per table."""
    exports, results = [
        _with_target_date_columns(warehouse, export, APPEND) for export in exports
    ], {}

    def try_append(
        ledger: Ledger, name: str, profile: ProfiledExport | ExportError
    ) -> AppendResult:
        try:
            if isinstance(profile, ExportError):
                raise profile
            return validate_and_append(ledger, profile)
        except (ExportError, SchemaMismatchError) as error:
            log.warning("refused to append %s to %s: %s", name, ledger.table, error)
            return AppendResult(name, "refused", str(error))

    def append_table_exports(table: str) -> None:
        ledger = Ledger(warehouse, f"raw.{table}")
        table_exports = {
            index: export
            for index, export in enumerate(exports)
            if export.table == table
        }
        for index, profile in zip(
            table_exports,
            profile_exports(ledger, list(table_exports.values())),
            strict=True,
        ):
            results[index] = try_append(ledger, table_exports[index].name, profile)

    run_for_each(
        warehouse.spark, append_table_exports, {export.table for export in exports}
    )
    return [results[index] for index in range(len(exports))]


def validate_and_append(ledger: Ledger, profiled: ProfiledExport) -> AppendResult:
    """Append a profiled export as in `append_export`, but raise `SchemaMismatchError` or `ExportError` on rejection."""
    if not ledger.find(profiled.entry()):
        target_df = ledger.warehouse.table(ledger.table)
        position_col = LOAD_POSITION_COLUMNS.get(profiled.export.table)
        expected_columns = [name for name in target_df.columns if name != position_col]
        if list(profiled.columns) != expected_columns:
            raise SchemaMismatchError(
                f"its columns are {list(profiled.columns)}, not {expected_columns}"
            )
        types = _widen_column_types(target_df, profiled)
        strict_types = {
            name: dtype
            for name, dtype in types.items()
            if not (position_col and dtype == DATE)
        }
        if invalid_values := profiled.unreadable_values(strict_types):
            raise SchemaMismatchError(
                f"it has values of the wrong type: {invalid_values}"
            )
    return _append(ledger, profiled)


def reject_reordered_duplicate(ledger: Ledger, profiled: ProfiledExport) -> None:
    """Raise `ExportError` if the export is a reordered copy of an applied export, unless row order matters.

    Order matters for tables that assign IDs in load order, and for member merges, where the last record per ID wins.
    In those cases the export counts as new. Elsewhere it could only duplicate rows or revert later changes.
    """
    export, entry = profiled.export, profiled.entry()
    order_matters = export.table in LOAD_POSITION_COLUMNS or (
        export.table,
        export.load_mode,
    ) == ("members", MERGE)
    if (
        not order_matters
        and ledger.find(entry, in_any_order=True)
        and not ledger.find(entry)
    ):
        raise ExportError(
            f"export '{export.name}' has been applied before, with the same records in another order"
        )


def append_and_rebuild(
    warehouse: Warehouse,
    exports: Sequence[CsvExport],
    as_of: date,
    extra_marts: Sequence[Mart] = (),
) -> list[AppendResult]:
    """Append the exports that match their raw table's schema, reject the rest, and rebuild all marts."""
    results = append_exports(warehouse, exports)
    refresh_marts(warehouse, as_of, extra_marts)
    return results


def merge_profiled(ledger: Ledger, profiled: ProfiledExport) -> None:
    """Merge a member or appointment export using its table's merge strategy."""
    strategies = {"members": _merge_members, "appointments": _merge_appointments}
    table = profiled.export.table
    if table not in strategies:
        raise ExportError(
            f"export '{profiled.name}' is for {table}; only {list(strategies)} can be merged"
        )
    target_df = ledger.warehouse.table(ledger.table)
    profiled.warn_of_unreadable_values(_get_column_types(target_df))
    with ledger.recording(profiled.entry()) as receipt:
        strategies[table](ledger.warehouse, target_df, profiled, receipt)


@scratch_scope()
def merge_member_export(warehouse: Warehouse, export: CsvExport) -> DataFrame:
    """Upsert new and changed members, and return the merged table with each row's `action`.

    The export's last record for an ID replaces all rows with that ID ('updated') or is 'inserted';
    all other rows are 'kept'. Records without a valid integer ID are written to `REJECTED_MEMBERS`,
    and applied records to `MEMBER_CHANGES`.
    """
    ledger = Ledger(warehouse, f"raw.{export.table}")
    merge_profiled(ledger, _profile_allow_empty(warehouse, export, MERGE))
    actions_df = warehouse.table(MEMBER_CHANGES).select("customer_id", "action")
    return (
        warehouse.table(ledger.table)
        .join(actions_df, "customer_id", "left")
        .fillna({"action": "kept"})
    )


@scratch_scope()
def merge_appointment_export(warehouse: Warehouse, export: CsvExport) -> DataFrame:
    """Insert the missing bookings from an overlapping export, and return `count_row_occurrences` for the table.

    Identical rows can be distinct bookings, so each row's final count is the greater of its counts in
    the table and the export. Rows added by this run are recorded in `ADDED_BOOKINGS`.
    """
    ledger = Ledger(warehouse, f"raw.{export.table}")
    merge_profiled(ledger, _profile_allow_empty(warehouse, export, MERGE))
    return merging.count_row_occurrences(
        warehouse.table(ledger.table), warehouse.table(ADDED_BOOKINGS)
    )


@scratch_scope()
def add_late_uses(warehouse: Warehouse, export: CsvExport) -> DataFrame:
    """Idempotently append late-arriving deal uses, loading invalid values as null.

    Return `MONTHLY_TOTALS` with the affected months flagged as `refreshed`.
    """
    months = append_late_profiled(
        Ledger(warehouse, DEAL_USES), _profile_allow_empty(warehouse, export, APPEND)
    )
    return warehouse.table(MONTHLY_TOTALS).withColumn(
        "refreshed", null_safe_isin(col("month"), months)
    )


def append_late_profiled(ledger: Ledger, profiled: ProfiledExport) -> list[date | None]:
    """Append a profiled export as in `add_late_uses`, and return the affected months."""
    batch = _append(ledger, profiled).batch
    dates_df = align_to_schema(profiled.records, columns(date=DATE))
    months = [
        row.month for row in dates_df.select(month_start("date")).distinct().collect()
    ]
    refresh_months(ledger.warehouse, batch, months)
    return months


def _merge_members(
    warehouse: Warehouse, members: DataFrame, profiled: ProfiledExport, receipt: str
) -> None:
    df, key = profiled.records, "customer_id"
    if key not in df.columns:
        raise ExportError(f"export '{profiled.name}' has no column '{key}' to merge on")
    rejected_df = df.filter(parse(key, WHOLE).isNull()).drop(FILE_ORDER)
    upserts_df = merging.compute_upserts(
        members, align_to_schema(df, members.schema, [FILE_ORDER]), key, FILE_ORDER
    )
    review_tables = {REJECTED_MEMBERS: rejected_df, MEMBER_CHANGES: upserts_df}
    run_for_each(
        warehouse.spark,
        lambda table: warehouse.replace(table, review_tables[table]),
        review_tables,
    )
    if num_rejected := warehouse.table(REJECTED_MEMBERS).count():
        log.warning(
            "%s: rejected %d records without a valid id; see %s",
            profiled.name,
            num_rejected,
            REJECTED_MEMBERS,
        )
    merged_df = merging.apply_upserts(members, warehouse.table(MEMBER_CHANGES), key)
    warehouse.replace("raw.members", merged_df, source=f"{profiled.name}#{receipt}")


def _merge_appointments(
    warehouse: Warehouse, stored: DataFrame, profiled: ProfiledExport, receipt: str
) -> None:
    warehouse.replace(
        ADDED_BOOKINGS,
        merging.find_missing_rows(
            stored, align_to_schema(profiled.records, stored.schema)
        ),
    )
    inserts_df = warehouse.table(ADDED_BOOKINGS)
    if not inserts_df.isEmpty():
        warehouse.append(
            "raw.appointments", merging.repeat_rows(inserts_df, "added"), receipt
        )


def _append(ledger: Ledger, profiled: ProfiledExport) -> AppendResult:
    warehouse = ledger.warehouse
    table = ledger.table
    position_col = LOAD_POSITION_COLUMNS.get(profiled.export.table)
    if existing_entry := ledger.find(profiled.entry()):
        log.info(
            "%s has been appended to %s before, with the same records, and is skipped",
            profiled.name,
            table,
        )
        return AppendResult(
            profiled.name, "already_appended", batch=existing_entry.receipt
        )
    reject_reordered_duplicate(ledger, profiled)

    target_df = warehouse.table(table)
    types = _widen_column_types(target_df, profiled)
    profiled.warn_of_unreadable_values(types)
    batch_df = align_to_schema(profiled.records, columns(**types), [FILE_ORDER])
    with ledger.recording(profiled.entry()) as receipt:
        if position_col in target_df.columns:
            max_position = target_df.agg(F.max(position_col)).first()[0] or 0
            batch_df = with_load_position(
                batch_df.drop(position_col), position_col, after=max_position
            )
        warehouse.append(
            table, batch_df.select(*map(quoted, target_df.columns)), receipt
        )
    log.info("appended %s to %s", profiled.name, table)
    return AppendResult(profiled.name, "appended", batch=receipt)


def _widen_column_types(
    stored: DataFrame, profiled: ProfiledExport
) -> dict[str, DataType]:
    """Return the stored table's column types, widened to preserve the export's decimal scale."""
    types = _get_column_types(stored)
    for name in types.keys() & profiled.columns.keys():
        types[name] = resolve_lossless_type(
            profiled.export.table, name, types[name], profiled.columns[name]
        )
    return types


def _get_column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def _with_target_date_columns(
    warehouse: Warehouse, export: CsvExport, load_mode: str
) -> CsvExport:
    """Return a copy of the export with the target table's date columns and the given load mode."""
    types = _get_column_types(warehouse.table(f"raw.{export.table}"))
    return replace(
        export,
        date_columns=[name for name in types if types[name] == DATE],
        load_mode=load_mode,
    )


def _profile_allow_empty(
    warehouse: Warehouse, export: CsvExport, load_mode: str
) -> ProfiledExport:
    """Profile an export. Empty exports are allowed because applying one is a no-op."""
    return profile_export(
        warehouse.spark,
        _with_target_date_columns(warehouse, export, load_mode),
        allow_empty=True,
    )
