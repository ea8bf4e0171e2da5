"""Queries that run the warehouse jobs end to end, each in a new scratch warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from retail_marts.concurrency import JobPool
from retail_marts.functions.columns import sums
from retail_marts.functions.frames import union_by_name
from retail_marts.operators.cleaning import EXPORT_COLUMN_ALIASES
from retail_marts.periods import Period, Pilot
from retail_marts.plans import (
    erasure,
    imports,
    intake,
    marts,
    monthly,
    preview,
    routine,
    snapshot,
    updates,
)
from retail_marts.queries.defaults import (
    FIRST_INBOX_DAY,
    LAST_TWO_YEARS,
    SITE_PILOT,
    TODAY,
)
from retail_marts.queries.shared_sql import (
    DEAL_FIELDS,
    INBOX,
    as_date,
    as_number,
    as_whole,
    field,
    month,
    integer_part,
)
from retail_marts.sources.csv_export import CsvExport, ExportError
from retail_marts.sources.inbox import unpack_exports
from retail_marts.sources.paths import ScratchFolder
from retail_marts.sources.tables import (
    DEAL_EXPORT_TYPES,
    LOAD_POSITION_COLUMNS,
    SCHEMAS,
    read_table,
    read_tables,
)
from retail_marts.sources.warehouse import VIEW, Warehouse, create_scratch_warehouse

# The marts that `update_and_refresh` reports on, mapped to the column to sum.
WATCHED_TOTALS = {
    "customer_360": "total_revenue",
    "customer_types": "customers",
    "members_by_city": "members",
    "revenue_by_city": "revenue",
    "revenue_monthly": "revenue",
    "home_kpi_report": "value",
    "coupon_performance": "revenue",
    "social_monthly": "views",
    "follower_range": "peak_followers",
}

# Source expressions, per list, for the label, detail, date and value columns of `publish_display_lists`.
LIST_SUMMARIES = {
    "deal_performance": ("pricing_code", "category", "NULL", "revenue"),
    "coupon_performance": ("coupon_code", "campaign", "NULL", "revenue"),
    "post_type_performance": ("post_type", "NULL", "NULL", "views"),
    "revenue_monthly": ("NULL", "NULL", "month", "revenue"),
    "coupon_monthly": ("NULL", "NULL", "month", "revenue"),
    "newsletters": ("campaign", "NULL", "date", "sent"),
    "follower_counts": ("platform", "NULL", "date", "followers"),
    "coupons": ("coupon_code", "campaign", "date", "revenue"),
}


def _get_pending_exports(
    spark: SparkSession, data_dir: str, **wanted: str | list[str]
) -> list[CsvExport]:
    """Unpack to CSV files the inbox exports whose metadata matches the `wanted` column filters."""
    export_files = read_table(spark, data_dir, "export_files")
    for name, value in wanted.items():
        export_files = export_files.filter(col(name).isin(value))
    return unpack_exports(
        export_files,
        read_table(spark, data_dir, "export_lines"),
        str(ScratchFolder(spark, "exports")),
    )


def _get_pending_export(
    spark: SparkSession, data_dir: str, export_name: str
) -> CsvExport:
    matches = _get_pending_exports(spark, data_dir, export_name=export_name)
    if not matches:
        raise ExportError(
            f"export '{export_name}' is missing from the inbox in {data_dir}"
        )
    return matches[0]


def _create_seeded_warehouse(
    spark: SparkSession, data_dir: str, definitions: list[marts.Mart]
) -> Warehouse:
    return create_scratch_warehouse(spark).attach_raw_tables(
        data_dir, marts.get_raw_dependencies(definitions)
    )


def import_export(
    spark: SparkSession, data_dir: str, export_name: str = "members_delta"
) -> DataFrame:
    """Load any export with an inferred schema and describe the resulting table."""
    report = imports.import_export(
        create_scratch_warehouse(spark),
        _get_pending_export(spark, data_dir, export_name),
    )
    return report.as_frame(spark)


def import_deal_export(
    spark: SparkSession, data_dir: str, export_name: str = "deals_full"
) -> DataFrame:
    """Load a full export of deal uses and return the typed raw table."""
    warehouse = create_scratch_warehouse(spark)
    export = _get_pending_export(spark, data_dir, export_name)
    report = imports.import_export(warehouse, export, types=DEAL_EXPORT_TYPES)
    return warehouse.table(report.table).select(*DEAL_EXPORT_TYPES)


IMPORT_DEAL_EXPORT_SQL = f"WITH {INBOX} SELECT {DEAL_FIELDS} FROM lines WHERE export_name = 'deals_full' AND is_record"


def import_newsletter_export(
    spark: SparkSession, data_dir: str, export_name: str = "newsletters_full"
) -> DataFrame:
    """Load a newsletter export with its source column names and read it through the staging view."""
    warehouse = create_scratch_warehouse(spark)
    export = _get_pending_export(spark, data_dir, export_name)
    imports.import_export(
        warehouse, export, types=imports.get_fixed_types(export.table)
    )
    marts.build_marts(warehouse, [marts.STAGED_NEWSLETTERS])
    return warehouse.table(marts.STAGED_NEWSLETTERS.full_name)


IMPORT_NEWSLETTER_EXPORT_SQL = f"""
WITH {INBOX}
SELECT {as_date(field("date"))} AS date, {field("campaign")} AS campaign, {as_whole(field("dispatched"))} AS sent,
    {as_whole(field("opened"))} AS opens, {as_whole(field("clicks"))} AS clicks,
    {as_whole(field("bounces"))} AS bounces, {as_whole(field("unsubscribes"))} AS unsubscribers
FROM lines WHERE export_name = 'newsletters_full' AND is_record
"""


def import_and_refresh(
    spark: SparkSession,
    data_dir: str,
    export_name: str = "posts_full",
    as_of: date = TODAY,
) -> DataFrame:
    """Overwrite the posts table from an export, rebuild and validate all marts, and return the monthly social mart."""
    warehouse = _create_seeded_warehouse(spark, data_dir, marts.standard_marts(as_of))
    imports.import_and_refresh(
        warehouse, _get_pending_export(spark, data_dir, export_name), as_of
    )
    return warehouse.table("mart.social_monthly")


IMPORT_AND_REFRESH_SQL = f"""
WITH {INBOX}
SELECT {month(as_date(field("date")))} AS month, sum({as_whole(field("views"))})::BIGINT AS views,
    sum({" + ".join(as_whole(field(metric)) for metric in ("likes", "comments", "shares", "saves"))})::BIGINT AS engagement
FROM lines WHERE export_name = 'posts_full' AND is_record GROUP BY 1
"""


def import_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending full exports into an empty warehouse, oldest first, and report every attempt."""
    return imports.import_backlog(
        create_scratch_warehouse(spark),
        _get_pending_exports(spark, data_dir, load_mode="replace"),
    )


IMPORT_BACKLOG_SQL = f"""
WITH {INBOX},
attempts AS (
    SELECT *, (SELECT count(*) FROM lines WHERE lines.export_name = layouts.export_name AND is_record) AS records
    FROM layouts WHERE load_mode = 'replace'
)
SELECT export_name, target_table, if(records > 0, 'loaded', 'refused') AS status, records,
    last_value(nullif(records, 0) IGNORE NULLS) OVER so_far AS table_rows,
    last_value(CASE WHEN records > 0 THEN list_count(names)::INT END IGNORE NULLS) OVER so_far AS table_columns
FROM attempts WINDOW so_far AS (PARTITION BY target_table ORDER BY received, export_name)
"""


def import_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that importing each pending full export would keep, remove and add, by month."""
    exports = _get_pending_exports(spark, data_dir, load_mode="replace")
    warehouse = create_scratch_warehouse(spark).attach_raw_tables(
        data_dir, {export.table for export in exports}
    )
    return preview.preview_imports(warehouse, exports)


def _export_diff_sql(table: str) -> str:
    """Return SQL that counts each distinct row's occurrences in a table and in each of its full exports."""
    parsers = {
        "date": as_date,
        "bigint": lambda text: as_whole(integer_part(text)),
        "string": str,
    }
    table_exprs, export_exprs = [], []
    for column in SCHEMAS[table].fields[table in LOAD_POSITION_COLUMNS :]:
        name = column.name
        data_type = column.dataType.simpleString()
        headers = [name, EXPORT_COLUMN_ALIASES.get(table, {}).get(name, name)]
        value = (
            f"if(trim({name}, ' ') <> '', {name}, NULL)"
            if data_type == "string"
            else name
        )
        value = value if data_type in parsers else f"{name}::DOUBLE"
        table_exprs.append(
            f"if(list_has_any(names, {headers}), {value}, NULL) AS {name}"
        )
        export_exprs.append(
            parsers.get(data_type, as_number)(
                f"coalesce({', '.join(map(field, headers))})"
            )
        )
    return f"""
        SELECT export_name, {month("date")} AS month, target_table, in_table, in_export FROM (
            SELECT * EXCLUDE (is_stored), count_if(is_stored) AS in_table, count_if(NOT is_stored) AS in_export
            FROM (
                SELECT export_name, target_table, true AS is_stored, {", ".join(table_exprs)}
                FROM {table} JOIN (SELECT DISTINCT export_name, target_table, names FROM records)
                    ON target_table = '{table}'
                UNION ALL
                SELECT export_name, target_table, false, {", ".join(export_exprs)}
                FROM records WHERE target_table = '{table}'
            )
            GROUP BY ALL
        )"""


_FULLY_EXPORTED = (
    "deal_uses",
    "newsletters",
    "appointments",
    "posts",
    "follower_counts",
)

IMPORT_CHANGE_PREVIEW_SQL = f"""
WITH {INBOX}, records AS MATERIALIZED (FROM lines WHERE load_mode = 'replace' AND is_record)
SELECT export_name, month, target_table, sum(in_table)::BIGINT AS stored_rows, sum(in_export)::BIGINT AS export_rows,
    sum(least(in_table, in_export))::BIGINT AS kept, stored_rows - kept AS removed, export_rows - kept AS added
FROM ({" UNION ALL ".join(map(_export_diff_sql, _FULLY_EXPORTED))}) GROUP BY 1, 2, 3
"""


def append_and_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Append the pending coupon batches that match the schema, rebuild all marts, and return the coupon totals."""
    warehouse = _create_seeded_warehouse(spark, data_dir, marts.standard_marts(as_of))
    batches = _get_pending_exports(
        spark, data_dir, target_table="coupons", load_mode="append"
    )
    updates.append_and_rebuild(warehouse, batches, as_of)
    return warehouse.table("mart.coupon_performance").drop("redemption_pct")


_COUPON_COUNTS = ", ".join(map(field, ("sent", "redeemed", "expired", "outstanding")))

APPEND_AND_REBUILD_SQL = f"""
WITH {INBOX},
batches AS (
    SELECT *, [{_COUPON_COUNTS}] AS count_texts, [{field("discount")}, {field("revenue")}] AS amount_texts
    FROM lines WHERE target_table = 'coupons' AND load_mode = 'append' AND is_record
        AND [name FOR name IN names IF name IS NOT NULL] = {SCHEMAS["coupons"].names}
),
typed AS (
    SELECT *, [{as_whole("v")} FOR v IN count_texts] AS counts,
        [{as_number("v", "DECIMAL(26, 10)")} FOR v IN amount_texts] AS amounts
    FROM batches
),
accepted AS (
    SELECT {field("date")}, {field("coupon_code")}, {field("campaign")},
        counts[1], counts[2], counts[3], counts[4], amounts[1], amounts[2]
    FROM typed
    QUALIFY bool_and(list_count(counts) + list_count(amounts) = list_count(count_texts || amount_texts))
        OVER (PARTITION BY export_name)
)
SELECT coupon_code, campaign, sum(sent)::BIGINT AS sent, sum(redeemed)::BIGINT AS redeemed,
    sum(expired)::BIGINT AS expired, sum(outstanding)::BIGINT AS outstanding,
    sum(discount)::DOUBLE AS discount, sum(revenue)::DOUBLE AS revenue
FROM (SELECT * FROM coupons UNION ALL SELECT * FROM accepted) GROUP BY coupon_code, campaign
"""


def merge_member_export(
    spark: SparkSession, data_dir: str, export_name: str = "members_delta"
) -> DataFrame:
    """Upsert an export of new and changed members and return the member table with each row's merge action."""
    warehouse = create_scratch_warehouse(spark).attach_raw_tables(data_dir, ["members"])
    return updates.merge_member_export(
        warehouse, _get_pending_export(spark, data_dir, export_name)
    )


MERGE_MEMBER_EXPORT_SQL = f"""
WITH {INBOX},
changes AS (
    SELECT {as_whole(field("customer_id"))} AS customer_id, {field("city")} AS city,
        {", ".join(f"{as_date(field(name))} AS {name}" for name in ("signup_date", "first_purchase", "last_purchase"))}
    FROM lines WHERE export_name = 'members_delta' AND customer_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY customer_id)
)
SELECT *, if(customer_id IN (SELECT customer_id FROM members), 'updated', 'inserted') AS action FROM changes
UNION ALL SELECT *, 'kept' FROM members ANTI JOIN changes USING (customer_id)
"""


def merge_appointment_reexport(
    spark: SparkSession, data_dir: str, export_name: str = "appointments_recent"
) -> DataFrame:
    """Insert only the new bookings from an overlapping export and return the table's distinct rows."""
    warehouse = create_scratch_warehouse(spark).attach_raw_tables(
        data_dir, ["appointments"]
    )
    return updates.merge_appointment_export(
        warehouse, _get_pending_export(spark, data_dir, export_name)
    )


_BOOKING_TEXTS = ("service", "cancelled", "category")

MERGE_APPOINTMENT_REEXPORT_SQL = f"""
WITH {INBOX},
bookings AS (
    SELECT true AS is_stored, customer_id, date,
        {", ".join(f"CASE WHEN trim({name}, ' ') <> '' THEN {name} END AS {name}" for name in _BOOKING_TEXTS)}
    FROM appointments
    UNION ALL
    SELECT false, {as_whole(field("customer_id"))}, {as_date(field("date"))}, {", ".join(map(field, _BOOKING_TEXTS))}
    FROM lines WHERE export_name = 'appointments_recent' AND is_record
)
SELECT customer_id, date, service, cancelled, category,
    greatest(count(*) FILTER (is_stored), count(*) FILTER (NOT is_stored)) AS copies,
    copies - count(*) FILTER (is_stored) AS added
FROM bookings GROUP BY 1, 2, 3, 4, 5
"""


def incremental_revenue_refresh(
    spark: SparkSession, data_dir: str, export_name: str = "deals_late"
) -> DataFrame:
    """Build the monthly revenue mart, ingest late-arriving deal uses, and flag the recomputed months."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        "raw.deal_uses", read_table(spark, data_dir, "deal_uses"), by_month_of="date"
    )
    monthly.refresh_monthly_totals(warehouse)
    return updates.add_late_uses(
        warehouse, _get_pending_export(spark, data_dir, export_name)
    )


INCREMENTAL_REVENUE_REFRESH_SQL = f"""
WITH {INBOX},
late AS (SELECT {DEAL_FIELDS} FROM lines WHERE export_name = 'deals_late' AND is_record)
SELECT {month("date")} AS month, count(*) AS uses, count(DISTINCT customer_id) AS customers,
    sum(revenue)::DOUBLE AS revenue, bool_or(is_late) AS refreshed
FROM (
    SELECT customer_id, date, revenue, false AS is_late FROM deal_uses
    UNION ALL SELECT customer_id, date, revenue::DECIMAL(26, 10), true FROM late
)
GROUP BY 1
"""


def refresh_marts(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Build the staging layer and all marts from the raw tables, and list them with their sizes."""
    warehouse = _create_seeded_warehouse(spark, data_dir, marts.standard_marts(as_of))
    return marts.describe_marts(warehouse, marts.refresh_marts(warehouse, as_of))


def mart_health_check(
    spark: SparkSession,
    data_dir: str,
    export_name: str = "posts_v1",
    as_of: date = TODAY,
) -> DataFrame:
    """Dry-run an import: check the mart views before ('intact') and after ('drifted') it overwrites its table."""
    views = [
        mart
        for mart in marts.standard_marts(as_of)
        if mart.kind == VIEW and mart.layer == "mart"
    ]
    warehouse = _create_seeded_warehouse(spark, data_dir, views)
    marts.build_marts(warehouse, views)
    baseline_df = marts.mart_health_check(warehouse)
    imports.import_export(warehouse, _get_pending_export(spark, data_dir, export_name))
    stages = {"intact": baseline_df, "drifted": marts.mart_health_check(warehouse)}
    return union_by_name(
        *(
            checks_df.select(lit(stage).alias("stage"), "*")
            for stage, checks_df in stages.items()
        )
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, periods: Pilot = SITE_PILOT
) -> DataFrame:
    """Publish all dashboard datasets as one snapshot and return its manifest."""
    tables = read_tables(spark, data_dir, *snapshot.SOURCE_TABLES)
    return snapshot.publish_snapshot(
        tables, as_of, periods, str(ScratchFolder(spark, "snapshot"))
    )


def publish_display_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's lists in display order, with all coupon rows and follower counts, and read them back."""
    output_dir = str(ScratchFolder(spark, "lists"))
    snapshot.publish_lists(
        read_tables(spark, data_dir, *snapshot.LIST_TABLES), output_dir
    )
    published = snapshot.read_snapshot(spark, output_dir)

    def summarize_list(
        name: str, label: str, detail: str, day: str, value: str
    ) -> DataFrame:
        exprs = (
            f"'{name}'",
            "position",
            f"string({label})",
            f"string({detail})",
            f"date({day})",
            f"double({value})",
        )
        df = published[snapshot.LIST_PREFIX + name].selectExpr(*exprs)
        return df.toDF("list_name", "position", "label", "detail", "date", "value")

    return union_by_name(
        *(
            summarize_list(name, *source_exprs)
            for name, source_exprs in LIST_SUMMARIES.items()
        )
    )


PUBLISH_DISPLAY_LISTS_SQL = f"""
WITH lists(list_name, label, detail, date, value, first_key, second_key) AS (
    SELECT 'deal_performance', pricing_code, category, NULL::DATE, sum(revenue)::DOUBLE, '', -sum(revenue)::DOUBLE
    FROM deal_uses WHERE pricing_code <> '' GROUP BY 2, 3
    UNION ALL SELECT 'coupon_performance', coupon_code, campaign, NULL, sum(revenue), '', -sum(revenue)
    FROM coupons GROUP BY 2, 3
    UNION ALL SELECT 'post_type_performance', post_type, NULL, NULL, sum(views), '', -sum(views)
    FROM posts WHERE post_type <> '' GROUP BY 2
    UNION ALL SELECT 'revenue_monthly', NULL, NULL, {month("date")}, sum(revenue), '', 0 FROM deal_uses GROUP BY 4
    UNION ALL SELECT 'coupon_monthly', NULL, NULL, {month(as_date("date"))}, sum(revenue), '', 0 FROM coupons GROUP BY 4
    UNION ALL SELECT 'newsletters', campaign, NULL, date, sent, '', -epoch(date) FROM newsletters
    UNION ALL SELECT 'follower_counts', platform, NULL, date, followers, date::TEXT, seq FROM follower_counts
    UNION ALL SELECT 'coupons', coupon_code, campaign, {as_date("date")}, revenue, coupon_code, 0 FROM coupons
)
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY first_key, second_key, date, label, detail, value) AS position,
    label, detail, date, value
FROM lists
"""


def append_social_exports(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Append all pending exports of posts and follower counts, rebuild downstream marts, and return both tables."""
    warehouse = create_scratch_warehouse(spark).attach_raw_tables(
        data_dir, LOAD_POSITION_COLUMNS
    )
    exports = _get_pending_exports(
        spark, data_dir, target_table=list(LOAD_POSITION_COLUMNS)
    )
    results = updates.append_exports(warehouse, exports)
    marts.build_marts(
        warehouse,
        marts.get_downstream_marts(marts.standard_marts(as_of), warehouse.names("raw")),
    )

    def read_with_lineage(table: str, id_column: str) -> DataFrame:
        # Each export's IDs follow the previous export's, so its minimum ID marks where its rows start.
        source_export = lit(None).cast("string")
        for export, result in zip(exports, results, strict=True):
            if export.table == table and result.batch:
                first_id = (
                    warehouse.read_batch(f"raw.{table}", result.batch)
                    .agg(F.min(id_column))
                    .scalar()
                )
                source_export = when(col("row_id") >= first_id, export.name).otherwise(
                    source_export
                )
        df = warehouse.table(f"raw.{table}").withColumnRenamed(id_column, "row_id")
        return df.select(
            lit(table).alias("target_table"),
            "row_id",
            source_export.alias("export_name"),
            *df.columns[1:],
        )

    return union_by_name(
        *(
            read_with_lineage(table, id_column)
            for table, id_column in LOAD_POSITION_COLUMNS.items()
        )
    )


def _appended_sql(table: str) -> str:
    """Return SQL that unions a table with its accepted exports, continuing its load position sequence."""
    id_field, *fields = SCHEMAS[table]
    parsers = {"date": as_date, "bigint": as_whole, "double": as_number, "string": str}
    exprs = {
        column.name: parsers[column.dataType.simpleString()](field(column.name))
        for column in fields
    }
    numeric_columns = [
        column.name
        for column in fields
        if column.dataType.simpleString() in ("bigint", "double")
    ]
    return f"""
        SELECT '{table}' AS target_table, {id_field.name} AS row_id, NULL::TEXT AS export_name, {", ".join(exprs)}
        FROM {table}
        UNION ALL
        SELECT target_table, (SELECT coalesce(max({id_field.name}), 0) FROM {table})
                + row_number() OVER (ORDER BY received, export_name, line_id),
            export_name, {", ".join(exprs.values())}
        FROM (
            FROM lines
            WHERE target_table = '{table}' AND is_record
                AND [name FOR name IN names IF name IS NOT NULL] = {list(exprs)}
            QUALIFY bool_and({" AND ".join(f"({field(name)} IS NULL) = ({exprs[name]} IS NULL)" for name in numeric_columns)})
                OVER (PARTITION BY export_name)
        )"""


APPEND_SOCIAL_EXPORTS_SQL = f"""
WITH {INBOX} FROM ({_appended_sql("posts")}) UNION ALL BY NAME FROM ({_appended_sql("follower_counts")})
"""


def update_and_refresh(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Build all marts, apply pending merges, late deals and full exports, and report mart metrics after each stage."""
    warehouse = _create_seeded_warehouse(spark, data_dir, marts.standard_marts(as_of))
    metrics = []

    def record_metrics(*_: str) -> None:
        stage = len(metrics) // len(WATCHED_TOTALS)
        for mart, column in WATCHED_TOTALS.items():
            mart_df = warehouse.read_version(warehouse.current_version(f"mart.{mart}"))
            totals_df = mart_df.selectExpr(
                str(stage), f"'{mart}'", "count(*)", f"double(sum({column}))"
            )
            metrics.append(totals_df.toDF("stage", "mart", "row_count", "total"))

    with JobPool(spark) as pool:
        merges = pool.submit(
            _get_pending_exports,
            spark,
            data_dir,
            export_name=["members_delta", "appointments_recent"],
        )
        late_deals = pool.submit(
            _get_pending_exports, spark, data_dir, export_name="deals_late"
        )
        backlog = pool.submit(
            _get_pending_exports, spark, data_dir, load_mode="replace"
        )
        marts.refresh_marts(warehouse, as_of)
        pending = routine.Updates(
            merges.result(), late_deals.result(), backlog.result()
        )
    record_metrics()
    routine.update_and_refresh(warehouse, pending, as_of, after_stage=record_metrics)
    return union_by_name(*metrics)


def process_export_inbox(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    first_run_from: date = FIRST_INBOX_DAY,
) -> DataFrame:
    """Process the inbox, erase lapsed customers, then reprocess it with older, late-arriving exports included."""
    with JobPool(spark) as pool:
        inbox_future = pool.submit(_get_pending_exports, spark, data_dir)
        warehouse = _create_seeded_warehouse(
            spark, data_dir, marts.standard_marts(as_of)
        )
        warehouse.attach_raw_tables(data_dir, ["web_events"])
        inbox = inbox_future.result()
    first_report = intake.process_inbox(
        warehouse,
        [export for export in inbox if export.received >= first_run_from],
        as_of,
    )
    erasure.erase_lapsed_customers(warehouse, as_of)
    runs = enumerate(
        (first_report, intake.process_inbox(warehouse, inbox, as_of)), start=1
    )
    return union_by_name(
        *(
            report.exports.select(lit(run).alias("run"), "*").drop("reason")
            for run, report in runs
        )
    )


def channel_daily_mart(
    spark: SparkSession, data_dir: str, period: Period = LAST_TWO_YEARS
) -> DataFrame:
    """Materialize a daily mart of revenue, signups, mailings, posts, bookings, web traffic and followers."""
    return marts.refresh_channel_daily(
        _create_seeded_warehouse(spark, data_dir, [marts.channel_daily_mart(period)]),
        period,
    )


CHANNEL_DAILY_MART_SQL = f"""
WITH dated_coupons AS MATERIALIZED (SELECT {as_date("date")} AS date, revenue FROM coupons)
SELECT day AS date,
    (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM deal_uses t WHERE t.date = day) AS deal_revenue,
    (SELECT count(DISTINCT customer_id) FROM deal_uses t WHERE t.date = day) AS buyers,
    (SELECT coalesce(sum(revenue), 0)::DOUBLE FROM dated_coupons t WHERE t.date = day) AS coupon_revenue,
    (SELECT count(*) FROM members WHERE signup_date = day) AS signups,
    (SELECT coalesce(sum(sent), 0)::BIGINT FROM newsletters t WHERE t.date = day) AS mails_sent,
    (SELECT coalesce(sum(views), 0)::BIGINT FROM posts t WHERE t.date = day) AS post_views,
    (SELECT count(*) FROM appointments t WHERE t.date = day) AS bookings,
    (SELECT count(DISTINCT user_id) FROM web_events WHERE ts::DATE = day) AS web_users,
    (SELECT count(DISTINCT event_id) FROM web_events WHERE ts::DATE = day AND event_name = 'purchase') AS web_purchases,
    (SELECT coalesce(sum(latest), 0)::BIGINT FROM (
        SELECT arg_max(t.followers, (t.date, seq)) AS latest FROM follower_counts t
        WHERE t.date <= day AND platform IS NOT NULL AND t.followers IS NOT NULL GROUP BY lower(trim(platform, ' '))
    )) AS followers
FROM (SELECT DATE '{LAST_TWO_YEARS.start}' + unnest(range({LAST_TWO_YEARS.days}))::INT AS day)
"""


def erase_lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    days: int = erasure.LAPSE_DAYS,
) -> DataFrame:
    """Erase the IDs of customers inactive for over `days` days and summarize the remaining rows by table and ID."""
    tables = [name.removeprefix("raw.") for name in erasure.ACTIVITY_COLUMNS]
    warehouse = create_scratch_warehouse(spark).attach_raw_tables(data_dir, tables)
    report = erasure.erase_lapsed_customers(warehouse, as_of, days)
    remaining_df = union_by_name(
        *(
            warehouse.table(f"raw.{table}").withColumn("table_name", lit(table))
            for table in tables
        )
    )
    totals_df = remaining_df.groupBy("table_name", "customer_id").agg(
        count("*").alias("row_count"), *sums("revenue")
    )
    return totals_df.join(report, "table_name").selectExpr(
        "table_name",
        "customer_id",
        "row_count",
        "if(customer_id IS NULL, erased_rows, 0) AS erased_rows",
        "double(revenue) AS revenue",
    )


ERASE_LAPSED_CUSTOMERS_SQL = f"""
WITH held(table_name, id, day, revenue) AS (
    SELECT 'members', customer_id, greatest(signup_date, first_purchase, last_purchase), NULL FROM members
    UNION ALL SELECT 'customer_segments', customer_id, NULL, NULL FROM customer_segments
    UNION ALL SELECT 'deal_uses', customer_id, date, revenue FROM deal_uses
    UNION ALL SELECT 'appointments', customer_id, date, NULL FROM appointments
    UNION ALL SELECT 'till_sales', customer_id, NULL, revenue FROM till_sales
    UNION ALL SELECT 'web_events', customer_id, ts::DATE, NULL FROM web_events
),
judged AS (
    SELECT *, (id IS NOT NULL AND max(day) OVER (PARTITION BY id) < DATE '{TODAY}' - 365) IS TRUE AS lapsed FROM held
)
SELECT table_name, if(lapsed, NULL, id) AS customer_id, count(*) AS row_count, count(*) FILTER (lapsed) AS erased_rows,
    sum(revenue)::DOUBLE AS revenue
FROM judged WHERE NOT (lapsed AND table_name IN ('members', 'customer_segments')) GROUP BY 1, 2
"""
