"""Full imports: overwrite a raw table with a CSV export, even if their schemas differ."""

from __future__ import annotations

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, expr, isnotnull
from pyspark.sql.types import DataType, DecimalType

from retail_marts.concurrency import run_for_each
from retail_marts.errors import SPARK_ERRORS, short_error_message
from retail_marts.functions.columns import quoted
from retail_marts.functions.frames import create_local_df
from retail_marts.functions.parsing import strip_zero_fraction
from retail_marts.operators import cleaning, export_audits
from retail_marts.operators.digests import (
    Digests,
    sum_hashes,
    compute_digests,
    record_hash,
)
from retail_marts.operators.profiling import profile_columns, text_columns
from retail_marts.plans.ledger import LedgerEntry, Ledger
from retail_marts.plans.marts import Mart, mart_health_check, refresh_marts
from retail_marts.sources.csv_export import (
    FILE_ORDER,
    REPLACE,
    CsvExport,
    ExportError,
    read_export,
    spans_lines,
)
from retail_marts.sources.paths import materialize, scratch_scope
from retail_marts.sources.tables import (
    DATE,
    LOAD_POSITION_COLUMNS,
    SCHEMAS,
    TEXT,
    WHOLE,
)
from retail_marts.sources.versions import Version
from retail_marts.sources.warehouse import Warehouse, repartition_by_month

log = logging.getLogger(__name__)

MALFORMED_LINES = "review.malformed_lines"

# Tables partitioned by month, mapped to the date column that determines the partition.
MONTH_PARTITION_COLUMNS = {"deal_uses": "date"}


@dataclass(frozen=True)
class ProfiledExport:
    """An export's cleaned string records, with their digests and a lazily evaluated profile in `columns`."""

    export: CsvExport
    records: DataFrame
    record_count: int
    digests: Digests
    profile: Callable[[], dict[str, Row]]

    @property
    def name(self) -> str:
        return self.export.name

    @cached_property
    def columns(self) -> dict[str, Row]:
        """The `profile_cells` row for each column, in header order."""
        return self.profile()

    @property
    def header(self) -> list[str]:
        return text_columns(self.records)

    def entry(self) -> LedgerEntry:
        return _build_ledger_entry(
            self.export, self.header, self.record_count, self.digests
        )

    def unreadable_values(self, types: Mapping[str, DataType]) -> dict[str, int]:
        """Count the values that cannot be parsed as their column's type, omitting columns that have none."""
        counts = {}
        for name, stats in self.columns.items():
            target_type = types.get(name, TEXT)
            invalid_numeric_count = stats.not_numeric + (
                stats.beyond_money if isinstance(target_type, DecimalType) else 0
            )
            counts[name] = {TEXT: 0, DATE: stats.bad_dates, WHOLE: stats.not_whole}.get(
                target_type, invalid_numeric_count
            )
        return {name: count for name, count in counts.items() if count}

    def warn_of_unreadable_values(self, types: Mapping[str, DataType]) -> None:
        _warn_of_unreadable_values(self.export, types, self.unreadable_values(types))


@dataclass(frozen=True)
class ImportReport:
    """Summary of an import. `column_types` lists the export's named columns in header order."""

    table: str
    records: int
    column_types: dict[str, str]
    unreadable_values: dict[str, int]
    absent_date_columns: list[str]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per imported column."""
        rows = [
            (
                position,
                name,
                data_type,
                self.records,
                self.unreadable_values.get(name, 0),
            )
            for position, (name, data_type) in enumerate(
                self.column_types.items(), start=1
            )
        ]
        schema = "position int, column_name string, data_type string, records long, unreadable_values long"
        return create_local_df(spark, rows, schema)


def read_records(spark: SparkSession, export: CsvExport) -> DataFrame:
    """Read an export as strings, dropping unnamed columns and blank lines. `FILE_ORDER` is contiguous within a split.

    The records are materialized in scratch space if they are multiline (costly to parse twice) or need a load position.
    """
    export = replace(export, multiline=spans_lines(spark, export))
    records_df = (
        read_export(spark, export)
        .transform(cleaning.drop_unnamed_columns)
        .transform(cleaning.drop_blank_records)
    )
    column_names = text_columns(records_df)
    if not column_names:
        raise ExportError(f"export '{export.name}' has no named columns")
    if export.table == "deal_uses" and "customer_id" in column_names:
        records_df = records_df.withColumn(
            "customer_id", strip_zero_fraction("customer_id")
        )
    file_order = expr(
        f"struct({FILE_ORDER}.file, {FILE_ORDER}.block, monotonically_increasing_id() AS row)"
    )
    records_df = records_df.withColumn(FILE_ORDER, file_order)
    if not (export.multiline or export.table in LOAD_POSITION_COLUMNS):
        return records_df
    with _reject_unreadable_files(export):
        return materialize(records_df, "csv-records")


def profile_export(
    spark: SparkSession, export: CsvExport, *, allow_empty: bool = False
) -> ProfiledExport:
    """Read and clean an export and profile it in one pass. Raises `ExportError` if there is nothing to load."""
    return _profile_records(
        export, read_records(spark, export), allow_empty=allow_empty
    )


def profile_exports(
    ledger: Ledger, exports: Sequence[CsvExport]
) -> list[ProfiledExport | ExportError]:
    """Profile the exports for a ledger's table concurrently, returning a profile or an `ExportError` for each.

    When an inbox retains old exports, most names are already in the ledger. For those, only digests are computed,
    which still requires a full scan. Their values are profiled in a second pass if the content turns out to be new.
    """
    spark = ledger.warehouse.spark
    known_names = {entry.export_name for entry in ledger.entries}

    def try_profile(export: CsvExport) -> ProfiledExport | ExportError:
        try:
            return (
                _digest_export(spark, export)
                if export.name in known_names
                else profile_export(spark, export)
            )
        except ExportError as error:
            return error

    return run_for_each(spark, try_profile, exports)


def group_by_table(exports: Sequence[CsvExport]) -> list[list[CsvExport]]:
    """Group exports by target table, preserving input order."""
    exports_by_table = defaultdict(list)
    for export in exports:
        exports_by_table[export.table].append(export)
    return list(exports_by_table.values())


@scratch_scope()
def import_export(
    warehouse: Warehouse,
    export: CsvExport,
    schema: str = "raw",
    types: Mapping[str, DataType] | None = None,
) -> ImportReport:
    """Atomically overwrite the table `<schema>.<export.table>` with an export. On failure, the old table is kept.

    Date columns are parsed as dates and all-numeric columns as numbers. The rest remain strings,
    including codes with leading zeros. `types` overrides this inference; unparseable values become null.
    The CSV is parsed only once if no types are left to infer, or if `read_records` materializes it.
    The export is loaded regardless of earlier loads and is recorded in the table's ledger.
    """
    export, ledger = replace(export, load_mode=REPLACE), Ledger(
        warehouse, f"{schema}.{export.table}"
    )
    records_df = read_records(warehouse.spark, export)
    known_types = dict.fromkeys(export.date_columns, DATE) | dict(types or {})
    if export.table in LOAD_POSITION_COLUMNS or not known_types.keys() >= set(
        text_columns(records_df)
    ):
        return import_profiled(ledger, _profile_records(export, records_df), types)
    return _import_in_one_pass(
        ledger,
        export,
        records_df,
        {name: known_types[name] for name in text_columns(records_df)},
    )


def import_profiled(
    ledger: Ledger,
    profiled: ProfiledExport,
    types: Mapping[str, DataType] | None = None,
) -> ImportReport:
    """Overwrite the ledger's table with an already profiled export. See `import_export`."""
    warehouse = ledger.warehouse
    export = profiled.export
    type_overrides = types or {}
    types = {
        name: type_overrides.get(name)
        or cleaning.resolve_lossless_type(
            export.table, name, cleaning.infer_column_type(stats), stats
        )
        for name, stats in profiled.columns.items()
    }
    typed_df = cleaning.convert_columns(profiled.records, types)
    position_column = LOAD_POSITION_COLUMNS.get(export.table)
    if position_column and position_column not in types:
        typed_df = with_load_position(typed_df, position_column)
    draft = warehouse.write_draft(
        ledger.table,
        typed_df.drop(FILE_ORDER),
        by_month_of=_month_partition_column(export, types),
    )
    _publish(ledger, profiled.entry(), draft)
    return _build_import_report(
        ledger.table,
        export,
        profiled.record_count,
        types,
        profiled.unreadable_values(types),
    )


def import_and_refresh(
    warehouse: Warehouse,
    export: CsvExport,
    as_of: date,
    schema: str = "raw",
    extra_marts: Sequence[Mart] = (),
) -> tuple[ImportReport, DataFrame]:
    """Run an end-to-end import: overwrite the export's table, rebuild all marts and check the mart views.

    Returns the import report and the results of `mart_health_check`.
    """
    report = import_export(
        warehouse, export, schema, types=get_fixed_types(export.table)
    )
    refresh_marts(warehouse, as_of, extra_marts)
    return report, mart_health_check(warehouse)


def get_fixed_types(table: str) -> dict[str, DataType]:
    """Return `types` overrides that pin a known table's integer and string columns, regardless of an export's values.

    Date and customer id types are determined per export, since an id may have leading zeros.
    """
    types = {
        field.name: field.dataType
        for field in SCHEMAS.get(table, ())
        if field.dataType in (WHOLE, TEXT) and field.name not in ("date", "customer_id")
    }
    return types | {
        alias: types[name]
        for name, alias in cleaning.EXPORT_COLUMN_ALIASES.get(table, {}).items()
    }


@scratch_scope()
def import_backlog(warehouse: Warehouse, backlog: Sequence[CsvExport]) -> DataFrame:
    """Import full exports in the given order, and report each attempt with the resulting table size.

    An empty export is marked 'refused' and processing continues. Tables are imported concurrently.
    If a table was loaded from one of these exports, all exports up to that one are skipped: a rerun produces the
    same report and ends on the last export, whether or not old versions have been removed. A skipped export
    that was never loaded is marked 'outdated', as is one received before the table's latest full export.
    Intermediate table versions that this run both wrote and replaced are deleted.
    """
    export_groups = group_by_table(
        [replace(export, load_mode=REPLACE) for export in backlog]
    )
    with warehouse.dropping_interim_versions():
        attempts = run_for_each(
            warehouse.spark,
            lambda exports: _import_sequentially(warehouse, exports),
            export_groups,
        )
    return create_local_df(
        warehouse.spark,
        [attempt for table_attempts in attempts for attempt in table_attempts],
        "export_name string, target_table string, status string, records long, table_rows long, table_columns int",
    )


def validate_exports(
    warehouse: Warehouse, export_files: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Quarantine lines with too few or too many fields in `MALFORMED_LINES`; return the inbox's `structure_report`."""
    warehouse.replace(
        MALFORMED_LINES, export_audits.malformed_lines(export_files, export_lines)
    )
    return export_audits.structure_report(export_files, export_lines)


def with_load_position(
    df: DataFrame, position_column: str, after: int = 0
) -> DataFrame:
    """Replace `FILE_ORDER` with a leading column that numbers the records in file order, starting at `after` + 1.

    `df` must come from materialized `read_records` output. Rows are already numbered within each file split,
    and are offset by the row counts of the preceding splits. This avoids shuffling the records: only one row
    per split is sorted and broadcast.
    """
    columns_sql = ", ".join(
        quoted(column) for column in df.columns if column != FILE_ORDER
    )
    indexed_df = df.selectExpr(f"{FILE_ORDER}.*", f"struct({columns_sql}) AS record")
    split_offset = expr(
        "sum(count(*)) OVER (ORDER BY file, block) - count(*) - min(row) AS shift"
    )
    joined_df = indexed_df.join(
        broadcast(indexed_df.groupBy("file", "block").agg(split_offset)),
        ["file", "block"],
    )
    return joined_df.selectExpr(
        f"row + shift + {after + 1} AS {position_column}", "record.*"
    )


def _profile_records(
    export: CsvExport, records_df: DataFrame, *, allow_empty: bool = False
) -> ProfiledExport:
    with _reject_unreadable_files(export):
        column_stats, digests = profile_columns(records_df, export.date_columns)
    if not column_stats and not allow_empty:
        raise ExportError(f"export '{export.name}' has no records")
    record_count = next((stats.cells for stats in column_stats.values()), 0)
    return ProfiledExport(
        export, records_df, record_count, digests, lambda: column_stats
    )


def _digest_export(spark: SparkSession, export: CsvExport) -> ProfiledExport:
    records_df = read_records(spark, export)
    with _reject_unreadable_files(export):
        record_count, digests = compute_digests(records_df, text_columns(records_df))
    if not record_count:
        raise ExportError(f"export '{export.name}' has no records")
    return ProfiledExport(
        export,
        records_df,
        record_count,
        digests,
        lambda: _profile_records(export, records_df).columns,
    )


def _import_in_one_pass(
    ledger: Ledger,
    export: CsvExport,
    records_df: DataFrame,
    types: Mapping[str, DataType],
) -> ImportReport:
    """Import an export, collecting the counts and checksum as observed metrics during the write.

    The metrics are observed in the final stage so that retries are not double-counted.
    """
    column_names = list(types)
    month_column = _month_partition_column(export, types)
    observation = Observation()
    non_null_flags = array(*(isnotnull(quoted(name)) for name in column_names))
    flagged_df = records_df.select(
        *map(quoted, column_names),
        non_null_flags.alias("_filled"),
        record_hash(column_names).alias("_hash"),
    )
    typed_df = cleaning.convert_columns(flagged_df, types)
    typed_df = (
        repartition_by_month(typed_df, month_column) if month_column else typed_df
    )
    parse_failure_exprs = (
        f"count_if(_filled[{i}] AND {quoted(name)} IS NULL) AS `{i}`"
        for i, name in enumerate(column_names)
    )
    typed_df = typed_df.observe(
        observation,
        F.count("*").alias("records"),
        sum_hashes("_hash"),
        *map(expr, parse_failure_exprs),
    )
    with _reject_unreadable_files(export):
        draft = ledger.warehouse.write_draft(
            ledger.table, typed_df.drop("_filled", "_hash"), by_month_of=month_column
        )

    metrics = observation.get
    if not metrics["records"]:
        draft.folder.discard()
        raise ExportError(f"export '{export.name}' has no records")
    _publish(
        ledger,
        _build_ledger_entry(
            export,
            column_names,
            metrics["records"],
            Digests(int(metrics["checksum"]), None),
        ),
        draft,
    )
    unreadable_counts = {
        name: metrics[str(i)] for i, name in enumerate(column_names) if metrics[str(i)]
    }
    return _build_import_report(
        ledger.table, export, metrics["records"], types, unreadable_counts
    )


@contextmanager
def _reject_unreadable_files(export: CsvExport) -> Iterator[None]:
    try:
        yield
    except SPARK_ERRORS as error:
        if "FAILED_READ_FILE" not in short_error_message(error):
            raise
        raise ExportError(
            f"export '{export.name}' is unreadable: {short_error_message(error)}"
        ) from error


def _month_partition_column(
    export: CsvExport, types: Mapping[str, DataType]
) -> str | None:
    column = MONTH_PARTITION_COLUMNS.get(export.table)
    return column if types.get(column) == DATE else None


def _build_ledger_entry(
    export: CsvExport, header: list[str], record_count: int, digests: Digests
) -> LedgerEntry:
    content_hash = hashlib.sha256(
        f"{header} {record_count} {digests.checksum}".encode()
    ).hexdigest()[:32]
    received = export.received and export.received.isoformat()
    return LedgerEntry(
        export.name,
        export.load_mode,
        received,
        content_hash,
        digests.order,
        record_count,
    )


def _publish(ledger: Ledger, entry: LedgerEntry, draft: Version) -> None:
    with ledger.recording(entry) as receipt:
        details = draft.details | {"source": f"{entry.export_name}#{receipt}"}
        ledger.warehouse.publish(ledger.table, replace(draft, details=details))


def _build_import_report(
    table: str,
    export: CsvExport,
    record_count: int,
    types: Mapping[str, DataType],
    unreadable_counts: dict[str, int],
) -> ImportReport:
    column_types = {name: data_type.simpleString() for name, data_type in types.items()}
    absent_date_columns = [name for name in export.date_columns if name not in types]
    _warn_of_unreadable_values(export, types, unreadable_counts)
    for name in absent_date_columns:
        log.warning("%s: there is no date column '%s'", export.name, name)
    log.info(
        "%s now has %d records in %d columns: %s",
        table,
        record_count,
        len(types),
        column_types,
    )
    return ImportReport(
        table, record_count, column_types, unreadable_counts, absent_date_columns
    )


def _warn_of_unreadable_values(
    export: CsvExport, types: Mapping[str, DataType], counts: Mapping[str, int]
) -> None:
    for name, count in counts.items():
        target_type = types[name].simpleString()
        log.warning(
            "%s: %d value(s) of '%s' do not read as %s and become null",
            export.name,
            count,
            name,
            target_type,
        )


def _import_sequentially(
    warehouse: Warehouse, exports: Sequence[CsvExport]
) -> list[tuple]:
    """Import one table's exports in order and return their rows for the `import_backlog` report."""
    table = exports[0].table
    ledger = Ledger(warehouse, f"raw.{table}")
    profiles = profile_exports(ledger, exports)
    entries = [
        isinstance(profile, ProfiledExport) and ledger.find(profile.entry())
        for profile in profiles
    ]
    last_full_entry = ledger.last_full_export()
    resume_index = max(
        (
            i + 1
            for i, entry in enumerate(entries)
            if entry and entry == last_full_entry
        ),
        default=0,
    )

    def get_table_size(versions: Iterable[Version]) -> tuple[int | None, int | None]:
        for stored_df in map(warehouse.read_version, versions):
            return stored_df.count(), sum(
                name != LOAD_POSITION_COLUMNS.get(table) for name in stored_df.columns
            )
        return None, None

    receipts = tuple(entry.receipt for entry in entries[:resume_index] if entry)
    prior_versions = [
        version
        for version in warehouse.history(ledger.table)
        if not str(version.source).endswith(receipts)
    ]
    attempts, size = [], None
    for i, (export, profile, entry) in enumerate(
        zip(exports, profiles, entries, strict=True)
    ):
        if isinstance(profile, ExportError):
            log.warning("refused: %s", profile)
            status = "refused"
            record_count = 0
            size = size or get_table_size(prior_versions)
        elif (
            (not entry)
            if i < resume_index
            else ledger.has_later(profile.entry(), [REPLACE])
        ):
            log.warning(
                "%s is not loaded, since %s comes from a later export",
                export.name,
                ledger.table,
            )
            status = "outdated"
            record_count = profile.record_count
            size = get_table_size(warehouse.history(ledger.table))
        else:
            if i >= resume_index:
                import_profiled(ledger, profile)
            status = "loaded"
            record_count = profile.record_count
            size = (profile.record_count, len(profile.header))
        attempts.append((export.name, table, status, record_count, *size))
    return attempts
