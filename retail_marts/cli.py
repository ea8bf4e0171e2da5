"""Command-line interface: run `python -m retail_marts --help`, or pass `__main__.py` to spark-submit."""

from __future__ import annotations

import inspect
import logging
import typing
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from retail_marts.functions.frames import union_by_name
from retail_marts.operators.display_lists import sort_for_display
from retail_marts.periods import Period, Pilot
from retail_marts.plans import (
    erasure,
    imports,
    intake,
    ledger,
    marts,
    preview,
    routine,
    snapshot,
    updates,
)
from retail_marts.queries.catalog import all_queries
from retail_marts.session import build_session
from retail_marts.sources.csv_export import MERGE, CsvExport, ExportError
from retail_marts.sources.inbox import unpack_exports
from retail_marts.sources.paths import ScratchFolder, SharedPath
from retail_marts.sources.tables import MissingTableError, read_table, read_tables
from retail_marts.sources.warehouse import TABLE, VIEW, Warehouse
from retail_marts.streaming.deal_exports import DealExportIngest
from retail_marts.streaming.feeds import watch_folder
from retail_marts.streaming.followers import CurrentFollowers
from retail_marts.streaming.job import StreamJob
from retail_marts.streaming.revenue import CityRevenue
from retail_marts.streaming.web import AbandonedCarts, HourlyFunnel, WebSessions

log = logging.getLogger("retail_marts")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit status 1 on an error, a rejected export, a broken view or incomplete work."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return 0 if options.command(options) else 1
    except (
        ExportError,
        MissingTableError,
        marts.MartError,
        erasure.ErasureOvertakenError,
    ) as error:
        log.error("%s", error)
        return 1


def list_queries(options: Namespace) -> bool:
    """List the available queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:28} {inspect.getdoc(query)}")
    return True


def run_query(options: Namespace) -> bool:
    """Run one query on a folder of raw tables."""
    settings = {name: getattr(options, name) for name in _query_settings(options.query)}
    result_df = options.query(_spark(options), options.data_dir, **settings)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        sort_for_display(options.query.__name__, result_df).show(
            options.rows, truncate=60
        )
    return True


def attach(options: Namespace) -> bool:
    """Initialize a warehouse from a folder of raw Parquet tables, without copying them."""
    tables = options.tables or marts.get_raw_dependencies(
        marts.standard_marts(options.as_of)
    )
    _warehouse(options).attach_raw_tables(options.data_dir, tables)
    return True


def import_csv(options: Namespace) -> bool:
    """Overwrite a table with a CSV export, rebuild all marts and check the mart views."""
    warehouse = _warehouse(options)
    export = _export(options, options.csv, date_columns=options.date_columns)
    if options.no_refresh:
        imports.import_export(
            warehouse, export, options.schema, imports.get_fixed_types(export.table)
        )
        return True
    _, health_df = imports.import_and_refresh(
        warehouse, export, options.as_of, options.schema, _load_extra_marts(options)
    )
    return _all_checks_passed(health_df)


def preview_csv(options: Namespace) -> bool:
    """Show per month what importing a CSV export would keep, remove and add, without changing its table."""
    monthly_diff_df = preview.preview_imports(
        _warehouse(options), [_export(options, options.csv)]
    )
    monthly_diff_df.orderBy("month").drop("export_name").show(1000, truncate=False)
    stored_count, removed_count = monthly_diff_df.agg(
        F.sum("stored_rows"), F.sum("removed")
    ).first()
    if stored_count is None:
        return False
    log.info(
        "%d of %d rows would be removed; see %s",
        removed_count,
        stored_count,
        preview.changes_table(options.table),
    )
    return 100 * removed_count <= options.max_removed * stored_count


def validate(options: Namespace) -> bool:
    """Validate the pending exports in the inbox and quarantine malformed lines in the warehouse."""
    inbox_tables = read_tables(
        _spark(options), options.data_dir, "export_files", "export_lines"
    )
    imports.validate_exports(_warehouse(options), **inbox_tables).orderBy(
        "export_name"
    ).show(1000, truncate=False)
    return True


def backlog(options: Namespace) -> bool:
    """Import all pending full exports in the inbox, oldest first, and refresh the marts."""
    warehouse = _warehouse(options)
    with ScratchFolder(warehouse.spark, "exports") as folder:
        attempts_df = imports.import_backlog(
            warehouse, _unpack_pending_exports(options, "load_mode = 'replace'", folder)
        )
    attempts_df.show(1000, truncate=False)
    return (
        _refresh_stale_marts(warehouse, options)
        and attempts_df.filter("status = 'refused'").isEmpty()
    )


def update(options: Namespace) -> bool:
    """Apply pending merges, late deal uses and full exports, refreshing and checking the marts after each stage."""
    warehouse = _warehouse(options)
    with ScratchFolder(warehouse.spark, "exports") as folder:
        pending = routine.Updates(
            merges=_unpack_pending_exports(
                options, "load_mode = 'merge'", folder / "merges"
            ),
            late_deals=_unpack_pending_exports(
                options,
                "load_mode = 'append' AND target_table = 'deal_uses'",
                folder / "late",
            ),
            backlog=_unpack_pending_exports(
                options, "load_mode = 'replace'", folder / "backlog"
            ),
        )
        health_by_stage = routine.update_and_refresh(
            warehouse, pending, options.as_of, _load_extra_marts(options)
        )
    return _all_checks_passed(
        union_by_name(
            *(
                df.select(lit(stage).alias("stage"), "*")
                for stage, df in health_by_stage.items()
            )
        )
    )


def inbox(options: Namespace) -> bool:
    """Apply each new export in the inbox once, in arrival order, and refresh the marts."""
    warehouse = _warehouse(options)
    with ScratchFolder(warehouse.spark, "exports") as folder:
        pending = _unpack_pending_exports(options, "true", folder)
        report = intake.process_inbox(
            warehouse, pending, options.as_of, _load_extra_marts(options)
        )
    report.exports.show(1000, truncate=80)
    return (
        _all_checks_passed(report.health)
        and report.exports.filter(col("status") == intake.REFUSED).isEmpty()
    )


def applied(options: Namespace) -> bool:
    """List the exports that have been applied to each table."""
    ledger.applied_exports(_warehouse(options)).orderBy("table_name", "step").show(
        options.rows, truncate=60
    )
    return True


def append_csv(options: Namespace) -> bool:
    """Append compatible CSV batches to a raw table and rebuild all marts."""
    batches = [_export(options, path) for path in options.csv]
    results = updates.append_and_rebuild(
        _warehouse(options), batches, options.as_of, _load_extra_marts(options)
    )
    return all(result.status != "refused" for result in results)


def merge_csv(options: Namespace) -> bool:
    """Idempotently merge a CSV export into the members or appointments table and refresh the marts."""
    warehouse = _warehouse(options)
    (outcome,) = intake.apply_exports(
        warehouse, [_export(options, options.csv, load_mode=MERGE)]
    )
    return outcome.status != intake.REFUSED and _refresh_stale_marts(warehouse, options)


def add_late_deals(options: Namespace) -> bool:
    """Append late deal uses, redo only their months of mart.monthly_totals, and refresh the other marts."""
    warehouse = _warehouse(options)
    export = _export(options, options.csv)
    updates.add_late_uses(warehouse, export).filter("refreshed").orderBy("month").show()
    return _refresh_stale_marts(warehouse, options)


def erase(options: Namespace) -> bool:
    """Erase the ids of long-inactive customers from all tables. Fail if older copies still contain them."""
    warehouse = _warehouse(options)
    erasure.erase_lapsed_customers(warehouse, options.as_of, options.days).orderBy(
        "table_name"
    ).show(100)
    residual_folders = erasure.find_residual_folders(warehouse)
    for folder in residual_folders:
        print(f"still to delete: {folder}")
    return not residual_folders


def channel_daily(options: Namespace) -> bool:
    """Store the daily figures of all channels over a period as mart.channel_daily."""
    marts.refresh_channel_daily(_warehouse(options), options.period)
    return True


def refresh(options: Namespace) -> bool:
    """Rebuild staging and all marts."""
    marts.refresh_marts(_warehouse(options), options.as_of, _load_extra_marts(options))
    return True


def check(options: Namespace) -> bool:
    """Read from every mart view and report those that fail."""
    return _all_checks_passed(marts.mart_health_check(_warehouse(options)))


def show(options: Namespace) -> bool:
    """Print the first rows of a warehouse table or view."""
    df = _warehouse(options).table(options.object)
    sort_for_display(options.object.partition(".")[2], df).show(
        options.rows, truncate=60
    )
    return True


def show_list(options: Namespace) -> bool:
    """Print a snapshot list in display order, optionally filtered by coupon code or account."""
    filters = dict(condition.split("=", 1) for condition in options.where)
    snapshot.read_list(_spark(options), options.snapshot, options.list, **filters).show(
        options.rows, truncate=60
    )
    return True


def publish(options: Namespace) -> bool:
    """Publish all dashboard datasets as one snapshot."""
    spark = _spark(options)
    warehouse = _warehouse(options) if options.warehouse else None

    def read_source(table: str) -> DataFrame:
        if warehouse and warehouse.exists(f"raw.{table}"):
            return marts.read_conformed(warehouse, f"raw.{table}")
        return read_table(spark, options.data_dir, table)

    tables = {table: read_source(table) for table in snapshot.SOURCE_TABLES}
    manifest_df = snapshot.publish_snapshot(
        tables, options.as_of, options.pilot, options.output, options.lists
    )
    manifest_df.orderBy("dataset").show(100, truncate=False)
    return True


def stream(options: Namespace) -> bool:
    """Incrementally update a table from the Parquet files in a landing folder."""
    spark = _spark(options)
    job = _stream_job(spark, options)
    stream_df = watch_folder(
        spark, options.landing, job.source_table, options.files_per_batch
    )
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream_df).show(options.rows, truncate=60)
    return True


def period(text: str) -> Period:
    """Parse a date range such as '2025-06-01..2025-06-30'."""
    return Period(*map(date.fromisoformat, text.split("..")))


def pilot(text: str) -> Pilot:
    """Parse two comma-separated periods."""
    return Pilot(*map(period, text.split(",")))


SETTING_TYPES = {
    date: (date.fromisoformat, "DAY"),
    Period: (period, "FIRST..LAST"),
    Pilot: (pilot, "FIRST..LAST,FIRST..LAST"),
    int: (int, "N"),
    float: (float, "X"),
}


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="retail_marts",
        description="Reports, warehouse jobs and streams for a shop.",
    )
    parser.add_argument(
        "--master",
        help="the Spark master, such as local[*]; leave out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_args, as_of_args, csv_args, mart_args, display_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    warehouse_args.add_argument(
        "--name", help="the prefix of its databases in the catalog"
    )
    as_of_args.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        metavar="DAY",
        help="today's date",
    )
    csv_args.add_argument(
        "--sep", default=";", help="the field separator (default: %(default)s)"
    )
    csv_args.add_argument(
        "--multiline",
        action=BooleanOptionalAction,
        help="whether quoted fields hold line breaks (default: find out)",
    )
    for kind in (TABLE, VIEW):
        mart_args.add_argument(
            f"--extra-{kind}",
            type=Path,
            action="append",
            default=[],
            metavar="FILE",
            help=f"SQL of a further {kind}",
        )
    refresh_args = ArgumentParser(
        add_help=False, parents=[warehouse_args, as_of_args, mart_args]
    )
    refresh_args.add_argument(
        "--no-refresh",
        action="store_true",
        help="only load; leave the mart tables as they are",
    )
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    add_command("list", list_queries)
    queries = add_command("query", run_query).add_subparsers(
        required=True, metavar="QUERY"
    )
    for name, query in all_queries().items():
        query_parser = queries.add_parser(
            name, parents=[display_args], description=query.__doc__
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument("data_dir")
        query_parser.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        for setting, (annotation, default) in _query_settings(query).items():
            converter, metavar = SETTING_TYPES.get(annotation, (str, "TEXT"))
            query_parser.add_argument(
                f"--{setting.replace('_', '-')}",
                type=converter,
                metavar=metavar,
                default=default,
            )

    attach_parser = add_command("attach", attach, warehouse_args, as_of_args)
    attach_parser.add_argument("data_dir")
    attach_parser.add_argument(
        "--tables",
        nargs="+",
        metavar="TABLE",
        help="default: those that the standard marts read",
    )
    import_parser = add_command("import", import_csv, refresh_args, csv_args)
    import_parser.add_argument("csv")
    import_parser.add_argument("table")
    import_parser.add_argument(
        "--schema", default="raw", help="the layer to load into (default: %(default)s)"
    )
    import_parser.add_argument(
        "--date-columns", nargs="*", default=[], metavar="COLUMN"
    )
    preview_parser = add_command("preview", preview_csv, warehouse_args, csv_args)
    preview_parser.add_argument("csv")
    preview_parser.add_argument("table")
    preview_parser.add_argument(
        "--max-removed",
        type=float,
        default=100,
        metavar="PERCENT",
        help="fail if more would go",
    )
    add_command("validate", validate, warehouse_args).add_argument("data_dir")
    add_command("backlog", backlog, refresh_args).add_argument("data_dir")
    add_command("update", update, warehouse_args, as_of_args, mart_args).add_argument(
        "data_dir"
    )
    add_command("inbox", inbox, warehouse_args, as_of_args, mart_args).add_argument(
        "data_dir"
    )
    add_command("applied", applied, warehouse_args, display_args)
    append_parser = add_command(
        "append", append_csv, warehouse_args, as_of_args, csv_args, mart_args
    )
    append_parser.add_argument("csv", nargs="+")
    append_parser.add_argument("table")
    merge_parser = add_command("merge", merge_csv, refresh_args, csv_args)
    merge_parser.add_argument("csv")
    merge_parser.add_argument("table", choices=("members", "appointments"))
    late_deals_parser = add_command(
        "late-deals", add_late_deals, refresh_args, csv_args
    )
    late_deals_parser.add_argument("csv")
    late_deals_parser.set_defaults(table="deal_uses")
    add_command("erase", erase, warehouse_args, as_of_args).add_argument(
        "--days", type=int, default=erasure.LAPSE_DAYS, metavar="N"
    )
    add_command("channel-daily", channel_daily, warehouse_args).add_argument(
        "period", type=period, metavar=SETTING_TYPES[Period][1]
    )
    add_command("refresh", refresh, warehouse_args, as_of_args, mart_args)
    add_command("check", check, warehouse_args)
    add_command("show", show, warehouse_args, display_args).add_argument(
        "object", help="such as mart.coupon_kpis"
    )
    snapshot_parser = add_command("snapshot", publish, as_of_args)
    snapshot_parser.add_argument("data_dir")
    snapshot_parser.add_argument("output")
    snapshot_parser.add_argument(
        "--warehouse", help="take the raw tables that this warehouse has from there"
    )
    snapshot_parser.add_argument(
        "--name", help="the prefix of its databases in the catalog"
    )
    snapshot_parser.add_argument(
        "--pilot", type=pilot, required=True, metavar=SETTING_TYPES[Pilot][1]
    )
    snapshot_parser.add_argument(
        "--lists",
        nargs="+",
        default=[],
        choices=snapshot.DISPLAY_LISTS,
        help="also publish these",
    )
    show_list_parser = add_command("show-list", show_list, display_args)
    show_list_parser.add_argument("snapshot")
    show_list_parser.add_argument("list", choices=snapshot.DISPLAY_LISTS)
    show_list_parser.add_argument(
        "--where", action="append", default=[], metavar="COLUMN=VALUE"
    )
    _add_stream_jobs(add_command("stream", stream), warehouse_args, display_args)
    return parser


def _add_stream_jobs(
    parser: ArgumentParser, warehouse_args: ArgumentParser, display_args: ArgumentParser
) -> None:
    stream_args = ArgumentParser(add_help=False, parents=[display_args])
    stream_args.add_argument("landing", help="the folder in which new files appear")
    stream_args.add_argument(
        "folder", help="the job's own folder; give the same one to resume"
    )
    stream_args.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute', say",
    )
    stream_args.add_argument("--files-per-batch", type=int, metavar="N")
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job_type: type[StreamJob], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = jobs.add_parser(
            name,
            parents=[stream_args, *parents],
            help=inspect.getdoc(job_type).partition(".")[0],
        )
        subparser.set_defaults(job_type=job_type)
        return subparser

    add_job("followers", CurrentFollowers)
    add_job("funnel", HourlyFunnel)
    add_job("sessions", WebSessions)
    add_job("abandoned-carts", AbandonedCarts)
    add_job("city-revenue", CityRevenue, warehouse_args)
    add_job("deal-lines", DealExportIngest, warehouse_args).add_argument(
        "data_dir", help="the folder that holds export_files"
    )


def _stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    if options.job_type is CityRevenue:
        return CityRevenue(
            spark, options.folder, _warehouse(options).table("raw.members")
        )
    if options.job_type is DealExportIngest:
        export_files_df = read_table(spark, options.data_dir, "export_files")
        return DealExportIngest(
            spark, options.folder, _warehouse(options), export_files_df
        )
    return options.job_type(spark, options.folder)


def _query_settings(query: Callable) -> dict[str, tuple[object, object]]:
    """Return the type and default of each query parameter after `spark` and `data_dir`."""
    types = typing.get_type_hints(query)
    parameters = list(inspect.signature(query).parameters.values())
    return {
        parameter.name: (types[parameter.name], parameter.default)
        for parameter in parameters[2:]
    }


def _spark(options: Namespace) -> SparkSession:
    return build_session(options.master)


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(options), options.warehouse, options.name)


def _export(options: Namespace, path: str, **kwargs: object) -> CsvExport:
    return CsvExport(
        path, options.table, sep=options.sep, multiline=options.multiline, **kwargs
    )


def _unpack_pending_exports(
    options: Namespace, condition: str, folder: SharedPath
) -> list[CsvExport]:
    files_df, lines_df = read_tables(
        folder.spark, options.data_dir, "export_files", "export_lines"
    ).values()
    return unpack_exports(files_df.filter(condition), lines_df, str(folder))


def _refresh_stale_marts(warehouse: Warehouse, options: Namespace) -> bool:
    if options.no_refresh:
        log.warning("the mart tables are stale until the next refresh")
        return True
    marts.refresh_marts(
        warehouse, options.as_of, _load_extra_marts(options), only_stale=True
    )
    return _all_checks_passed(marts.mart_health_check(warehouse))


def _load_extra_marts(options: Namespace) -> list[marts.Mart]:
    files = [(TABLE, path) for path in options.extra_table] + [
        (VIEW, path) for path in options.extra_view
    ]
    return [
        marts.Mart.from_sql(path.stem, kind, path.read_text()) for kind, path in files
    ]


def _all_checks_passed(health_df: DataFrame) -> bool:
    health_df.show(100, truncate=120)
    return health_df.filter("NOT ok").isEmpty()
