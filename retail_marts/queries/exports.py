"""Queries that audit pending exports in the inbox without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.operators import export_audits
from retail_marts.plans.imports import validate_exports
from retail_marts.queries.shared_sql import INBOX, as_date, as_number
from retail_marts.sources.tables import read_tables
from retail_marts.sources.warehouse import create_scratch_warehouse


def _read_inbox(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, "export_files", "export_lines")


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's lines against its header and quarantine malformed lines for review."""
    return validate_exports(
        create_scratch_warehouse(spark), **_read_inbox(spark, data_dir)
    )


EXPORT_VALIDATION_SQL = f"""
WITH {INBOX}
SELECT export_name, list_count(layouts.names)::INT AS named_columns,
    (len(layouts.names) - list_count(layouts.names))::INT AS unnamed_columns, count(line) AS total_lines,
    count(*) FILTER (NOT is_record) AS blank_lines,
    count(*) FILTER (is_record AND len(fields) < len(layouts.names)) AS short_lines,
    count(*) FILTER (is_record AND len(fields) > len(layouts.names)) AS long_lines,
    count(*) FILTER (is_record AND len(fields) = len(layouts.names)) AS good_lines,
    count(*) FILTER (is_record) - count(DISTINCT line) FILTER (is_record) AS repeated_lines,
    count(*) FILTER (is_record) > 0 AS loadable
FROM layouts LEFT JOIN lines USING (export_name) GROUP BY export_name, layouts.names
"""


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse failure count and date range for each export's date columns."""
    return export_audits.date_parse_audit(**_read_inbox(spark, data_dir))


DATE_PARSE_AUDIT_SQL = f"""
WITH {INBOX},
cells AS (
    SELECT export_name, column_name, i IS NOT NULL AS present, fields[i] AS text, {as_date("fields[i]")} AS day
    FROM (SELECT DISTINCT export_name, unnest(date_columns) AS column_name FROM export_files)
    LEFT JOIN named USING (export_name, column_name) LEFT JOIN lines USING (export_name)
)
SELECT export_name, column_name, present, count(text) AS filled, count(text) - count(day) AS failed,
    min(day) AS first_date, max(day) AS last_date
FROM cells GROUP BY 1, 2, 3
"""


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns would be inferred as numeric, their control totals, and why the others would not."""
    return export_audits.numeric_column_profile(**_read_inbox(spark, data_dir))


NUMERIC_COLUMN_PROFILE_SQL = f"""
WITH {INBOX},
cells AS (
    SELECT export_name, column_name, trim(fields[i], ' ') AS text, {as_number("fields[i]")} AS number
    FROM named LEFT JOIN lines USING (export_name) WHERE NOT list_contains(named.date_columns, column_name)
)
SELECT export_name, column_name, count(text) AS filled,
    count(*) FILTER (regexp_matches(text, '^0[0-9]')) AS leading_zero,
    count(text) - count(number) AS not_numeric, filled > 0 AND leading_zero = 0 AND not_numeric = 0 AS is_numeric,
    CASE WHEN is_numeric THEN sum(number::DECIMAL(38, 6))::DOUBLE END AS total
FROM cells GROUP BY 1, 2
"""


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema changes each full export would make to its target table."""
    return export_audits.export_schema_drift(**_read_inbox(spark, data_dir))


EXPORT_SCHEMA_DRIFT_SQL = f"""
WITH {INBOX},
successions AS (
    SELECT export_name,
        lag(export_name) OVER (PARTITION BY target_table ORDER BY received, export_name) AS previous_export
    FROM export_files WHERE load_mode = 'replace' AND export_name IN (SELECT export_name FROM lines WHERE is_record)
    QUALIFY previous_export IS NOT NULL
),
kinds AS (
    SELECT export_name AS owner, column_name,
        CASE WHEN is_numeric IS NULL THEN 'date' WHEN is_numeric THEN 'number' ELSE 'text' END AS kind
    FROM named LEFT JOIN ({NUMERIC_COLUMN_PROFILE_SQL}) USING (export_name, column_name)
),
compared AS (
    SELECT export_name, column_name, previous_export,
        max(kind) FILTER (owner = previous_export) AS old_type, max(kind) FILTER (owner = export_name) AS new_type
    FROM successions JOIN kinds ON owner IN (export_name, previous_export) GROUP BY 1, 2, 3
)
SELECT export_name, column_name, previous_export,
    CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    old_type, new_type
FROM compared WHERE old_type IS DISTINCT FROM new_type
"""
