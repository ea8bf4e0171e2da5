"""A warehouse of Parquet tables and SQL views in the Spark catalog, with one database per layer.

Objects are named `layer.name`. The jobs use the layers `raw`, `staging`, `mart` and `review`. Table
files are stored in `<root>/<layer>/<name>/<version>/stored_batch=<batch>/`; see `versions` for the
commit protocol. The file system is the source of truth and the catalog is synced from it, so a
warehouse can be reopened with or without a metastore.

Appends never rewrite existing rows. If the current version is external or a batch needs wider numeric
types, a new version extends it and the catalog exposes their union as a view. Tables partitioned by
month have an extra catalog column, `MONTH_FOLDER`; filtering on it enables partition pruning.
"""

from __future__ import annotations

import hashlib
import logging
import re
import threading
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, DoubleType, NumericType, StructType

from retail_marts.concurrency import run_for_each
from retail_marts.errors import short_error_message
from retail_marts.functions.columns import null_safe_isin, month_start, quoted
from retail_marts.sources.paths import ScratchFolder, SharedPath
from retail_marts.sources.tables import MissingTableError, table_path
from retail_marts.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

TABLE, VIEW = "table", "view"
BATCH_FOLDER = "stored_batch"
MONTH_FOLDER = "stored_month"
SCHEMA_BATCH = f"{BATCH_FOLDER}=0-columns"


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema is incompatible with the target table."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        """Open a new or existing warehouse under `root`.

        Databases are named `<name>_<layer>`. Views reference them, so do not change the name of an
        existing warehouse. By default, the name is derived from `root`.
        """
        self.spark = spark
        self.root = SharedPath(spark, root).absolute()
        self.name = (
            name or f"retail_{hashlib.sha256(str(self.root).encode()).hexdigest()[:12]}"
        )
        self._catalog_change = threading.RLock()
        self._extending = threading.Lock()
        self._own_versions: list[tuple[str, Version]] = []
        self._restore_catalog()

    def identifier(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view."""
        layer, short_name = _split_table_name(name)
        return f"{self._database(layer)}.{quoted(short_name)}"

    def exists(self, name: str) -> bool:
        return self._versions(name).current() is not None

    def layers(self) -> list[str]:
        return [layer.name for layer in self.root.children()]

    def names(self, layer: str, kind: str | None = None) -> list[str]:
        """List the objects in a layer, optionally filtered by `kind` (table or view)."""
        versions = {
            f"{layer}.{child.name}": VersionedFolder(child).current()
            for child in (self.root / layer).children()
        }
        return [
            name
            for name, version in versions.items()
            if version and kind in (None, version.details["kind"])
        ]

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table or view."""
        rows, version = self._declared(name)
        return rows.drop(MONTH_FOLDER) if version.details.get("by_month_of") else rows

    def months(
        self, name: str, date_column: str, months: Iterable[date | None]
    ) -> DataFrame:
        """Read the given months (None matches null dates), pruning partitions if partitioned on `date_column`."""
        rows, version = self._declared(name)
        month = (
            col(MONTH_FOLDER)
            if version.details.get("by_month_of") == date_column
            else month_start(date_column)
        )
        return rows.filter(null_safe_isin(month, months)).drop(MONTH_FOLDER)

    def current_version(self, name: str) -> Version:
        version = self._versions(name).current()
        if version is None:
            raise MissingTableError(f"the warehouse at {self.root} has no {name}")
        return version

    def history(self, name: str) -> list[Version]:
        """Return a table's versions, newest first."""
        return list(self._versions(name).history())

    def read_version(self, version: Version) -> DataFrame:
        """Read a specific table version, provided its files have not been deleted."""
        if _is_registered_as_view(version):
            return self.spark.sql(_build_union_sql(version)).drop(MONTH_FOLDER)
        reader = self.spark.read.schema(version.details["columns"])
        return reader.parquet(
            _get_location(version), recursiveFileLookup=not _is_external(version)
        )

    def superseded_folders(self) -> list[str]:
        """List the folders no current table references. They are safe to delete once running queries have finished."""
        objects = (
            child for layer in self.root.children() for child in layer.children()
        )
        return [
            str(folder)
            for child in objects
            for folder in VersionedFolder(child).superseded()
        ]

    def older_copies(self) -> list[str]:
        """List the `superseded_folders` that contain data."""
        return [
            folder
            for folder in self.superseded_folders()
            if SharedPath(self.spark, folder).children()
        ]

    @contextmanager
    def dropping_interim_versions(self) -> Iterator[None]:
        """On exit, delete the versions that were both written and superseded within this context."""
        start_index = len(self._own_versions)
        try:
            yield
        finally:
            new_versions = self._own_versions[start_index:]
            names = {name for name, _ in new_versions}
            superseded = {
                str(folder)
                for name in names
                for folder in self._versions(name).superseded()
            }
            for _, version in new_versions:
                if str(version.folder) in superseded:
                    version.folder.discard()

    def attach_raw_tables(self, data_dir: str, tables: Iterable[str]) -> Warehouse:
        """Register existing Parquet data as external tables in the raw layer. The files are never modified."""

        def register_table(table: str) -> None:
            location = SharedPath(self.spark, table_path(data_dir, table)).absolute()
            if not location.exists():
                raise MissingTableError(
                    f"source table '{table}' is missing from {data_dir}"
                )
            name = f"raw.{table}"
            schema_ddl = _schema_to_ddl(self.spark.read.parquet(str(location)).schema)
            self.publish(
                name,
                self._draft(
                    name, kind=TABLE, columns=schema_ddl, location=str(location)
                ),
            )

        run_for_each(self.spark, register_table, tables)
        return self

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table to append to, unless it already exists."""
        if not self.exists(name):
            draft = self._draft(name, kind=TABLE, columns=_schema_to_ddl(schema))
            draft.folder.mkdir()
            self.publish(name, draft)

    def define_view(self, name: str, query: str) -> None:
        self.publish(name, self._draft(name, kind=VIEW, query=query))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        by_month_of: str | None = None,
        source: object = None,
    ) -> None:
        """Create or replace a table, keeping the old one visible until the write completes. See `write_draft`."""
        self.publish(
            name, self.write_draft(name, rows, by_month_of=by_month_of, source=source)
        )

    def write_draft(
        self,
        name: str,
        rows: DataFrame,
        *,
        by_month_of: str | None = None,
        source: object = None,
    ) -> Version:
        """Write a table's next version without publishing it.

        `by_month_of` names a date column to partition by month. `source` is provenance metadata,
        stored with the version as JSON.
        """
        return self._write_base(name, rows, by_month_of=by_month_of, source=source)

    def write_correction(self, name: str, rows: DataFrame) -> Version:
        """Write a draft derived from the table's own rows, preserving its source metadata and batch history."""
        current = self.current_version(name)
        metadata = {key: current.details.get(key) for key in ("by_month_of", "source")}
        batches = [
            child.name
            for version in current.lineage()
            for child in version.folder.children()
        ]
        return self._write_base(
            name,
            rows,
            **metadata,
            absorbed=sorted({*batches, *_get_merged_batches(current)}),
        )

    def publish(self, name: str, draft: Version) -> None:
        """Commit a draft as the current version, rolling back if the catalog update or marker write fails."""
        with self._catalog_change:
            try:
                self._declare(name, draft)
                draft.publish()
            except Exception:
                self._restore(name)
                raise

    def batches(self, name: str) -> list[str]:
        """List the batches that currently make up a table. Appends add entries; other writes replace them."""
        return sorted(
            f"{version.folder.name}/{batch}"
            for version in self.current_version(name).lineage()
            for batch in (
                [child.name for child in version.folder.children()] or ["attached"]
            )
            if batch != SCHEMA_BATCH
        )

    def read_batches(self, name: str, batches: Collection[str]) -> list[DataFrame]:
        """Read a table as of the given `batches`, returning one DataFrame per version that has not been deleted."""
        dfs = []
        for version in self.history(name):
            folders = [
                str(version.folder.sibling(batch))
                for batch in batches
                if batch.startswith(version.folder.name)
            ]
            if folders and _is_external(version):
                dfs.append(self.read_version(version))
            elif folders:
                reader = self.spark.read.schema(version.details["columns"])
                dfs.append(reader.parquet(*folders, recursiveFileLookup=True))
        return dfs

    def has_batch(self, name: str, batch: str) -> bool:
        """Return whether a batch has been appended since the table was last replaced."""
        if not self.exists(name):
            return False
        current = self.current_version(name)
        return bool(self._holder_of(name, batch)) or _get_batch_folder(
            current, batch
        ).name in _get_merged_batches(current)

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """Read the rows appended by one batch. The table must not have been rewritten since."""
        version = self._holder_of(name, batch)
        reader = self.spark.read.schema(version.details["columns"])
        return reader.parquet(
            str(_get_batch_folder(version, batch)), recursiveFileLookup=True
        )

    def append(self, name: str, rows: DataFrame, batch: str) -> bool:
        """Atomically append rows that match the table's schema. Return False if the batch was already appended.

        If a numeric column has a wider type in the batch, the table's column is widened to match.
        """
        with self._extending:
            target_df = self.table(name)
            version = self.current_version(name)
            type_pairs = (
                (old.dataType, new.dataType)
                for old, new in zip(target_df.schema, rows.schema, strict=True)
            )
            if rows.columns != target_df.columns or not all(
                _is_type_compatible(new, old) for old, new in type_pairs
            ):
                raise SchemaMismatchError(
                    f"{name} has columns {target_df.dtypes}, but batch '{batch}' has {rows.dtypes}"
                )
            if self.has_batch(name, batch):
                return False
            if _is_external(version) or rows.dtypes != target_df.dtypes:
                self.publish(name, self._write_extension(name, version, rows, batch))
                return True
        _get_batch_folder(version, batch).write_parquet(_create_writer(rows, version))
        self.spark.catalog.refreshTable(self.identifier(name))
        return True

    def _write_base(self, name: str, rows: DataFrame, **details: object) -> Version:
        draft = self._draft(
            name,
            kind=TABLE,
            columns=_schema_to_ddl(rows.drop(MONTH_FOLDER).schema),
            **details,
        )
        _create_writer(rows, draft).parquet(str(draft.folder / f"{BATCH_FOLDER}=base"))
        if details["by_month_of"]:
            _write_schema_file(rows.drop(MONTH_FOLDER), draft)
        return draft

    def _write_extension(
        self, name: str, base: Version, rows: DataFrame, batch: str
    ) -> Version:
        metadata = {
            key: base.details.get(key) for key in ("kind", "by_month_of", "source")
        }
        draft = self._draft(
            name,
            **metadata,
            columns=_schema_to_ddl(rows.schema),
            extends=base.folder.name,
        )
        _get_batch_folder(draft, batch).write_parquet(_create_writer(rows, draft))
        if metadata["by_month_of"]:
            _write_schema_file(rows, draft)
        return draft

    def _declared(self, name: str) -> tuple[DataFrame, Version]:
        with self._catalog_change:
            version = self.current_version(name)
            self._declare(name, version)
            return self.spark.table(self.identifier(name)), version

    def _holder_of(self, name: str, batch: str) -> Version | None:
        lineage = self.current_version(name).lineage()
        return next(
            (
                version
                for version in lineage
                if _get_batch_folder(version, batch).exists()
            ),
            None,
        )

    def _database(self, layer: str) -> str:
        return quoted(f"{self.name}_{layer}")

    def _versions(self, name: str) -> VersionedFolder:
        layer, short_name = _split_table_name(name)
        return VersionedFolder(self.root / layer / short_name)

    def _draft(self, name: str, **details: object) -> Version:
        draft = self._versions(name).draft(**details)
        self._own_versions.append((name, draft))
        return draft

    def _restore_catalog(self) -> None:
        """Register tables, then views in creation order, so that each view follows its dependencies."""
        versions = {
            name: self.current_version(name)
            for layer in self.layers()
            for name in self.names(layer)
        }
        for name in sorted(
            versions,
            key=lambda name: (
                versions[name].details["kind"] == VIEW,
                versions[name].made_at,
            ),
        ):
            self._restore(name)

    def _restore(self, name: str) -> None:
        try:
            if self.exists(name):
                self._declare(name, self.current_version(name))
        except AnalysisException as error:
            log.warning("%s cannot be read: %s", name, short_error_message(error))

    def _declare(self, name: str, version: Version) -> None:
        """Register a version in the catalog. The entry's comment records which version it currently points to."""
        identifier = self.identifier(name)
        details = version.details
        run_sql = self.spark.sql
        entry = (
            self.spark.catalog.getTable(identifier)
            if self.spark.catalog.tableExists(identifier)
            else None
        )
        if entry and entry.description == str(version.folder):
            return

        comment = _to_sql_literal(version.folder)
        location = _to_sql_literal(_get_location(version))
        if entry is None:
            self._create_database(_split_table_name(name)[0])
        elif entry.tableType == "VIEW" and not _is_registered_as_view(version):
            run_sql(f"DROP VIEW {identifier}")
        elif entry.tableType == "EXTERNAL":
            current = self._versions(name).current()
            can_relocate = (
                current
                and not _is_registered_as_view(version)
                and _build_table_layout_ddl(current) == _build_table_layout_ddl(version)
            )
            if can_relocate and entry.description == str(current.folder):
                # SET LOCATION keeps the table available throughout. An empty comment marks an interrupted update.
                run_sql(f"ALTER TABLE {identifier} SET TBLPROPERTIES (comment = '')")
                run_sql(f"ALTER TABLE {identifier} SET LOCATION {location}")
                run_sql(
                    f"ALTER TABLE {identifier} SET TBLPROPERTIES (comment = {comment})"
                )
                return
            run_sql(f"DROP TABLE {identifier}")

        if _is_registered_as_view(version):
            query = (
                details["query"]
                if details["kind"] == VIEW
                else _build_union_sql(version)
            )
            run_sql(f"CREATE OR REPLACE VIEW {identifier} COMMENT {comment} AS {query}")
        else:
            run_sql(
                f"CREATE TABLE {identifier} {_build_table_layout_ddl(version)} COMMENT {comment} LOCATION {location}"
            )

    def _create_database(self, layer: str) -> None:
        # Keep the database location separate from the data, so that dropping the database deletes no table files.
        location = _to_sql_literal(self.root / "_catalog" / layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._database(layer)} LOCATION {location}"
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    warehouse = Warehouse(spark, str(ScratchFolder(spark, "warehouse")))
    log.info("working in the scratch warehouse %s", warehouse.root)
    return warehouse


def repartition_by_month(rows: DataFrame, date_column: str) -> DataFrame:
    """Rebalance by month for a partitioned write, splitting large months. The result is not reshuffled on write."""
    return rows.withColumn(MONTH_FOLDER, month_start(date_column)).hint(
        "rebalance", MONTH_FOLDER
    )


def _split_table_name(name: str) -> tuple[str, str]:
    match = re.fullmatch(r"([a-z][a-z0-9_]*)\.([a-z][a-z0-9_]*)", name)
    if not match:
        raise ValueError(
            f"'{name}' is not of the form layer.name in lower-case letters, digits and underscores"
        )
    return match[1], match[2]


def _to_sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()


def _is_external(version: Version) -> bool:
    return "location" in version.details


def _get_location(version: Version) -> str:
    return version.details.get("location", str(version.folder))


def _build_table_layout_ddl(version: Version) -> str:
    """Build the schema and format clauses of CREATE TABLE. Only attached external tables use partition discovery."""
    return f"({version.details.get('columns')}) USING parquet OPTIONS (recursiveFileLookup {not _is_external(version)})"


def _get_batch_folder(version: Version, batch: str) -> SharedPath:
    return version.folder / f"{BATCH_FOLDER}=added-{quote(batch, safe='')}"


def _get_merged_batches(version: Version) -> list[str]:
    """Return the folder names of the batches that a correction merged into the table's base version."""
    return version.lineage()[-1].details.get("absorbed", [])


def _create_writer(rows: DataFrame, version: Version) -> DataFrameWriter:
    date_column = version.details.get("by_month_of")
    if date_column is None:
        return rows.write
    partitioned_df = (
        rows
        if MONTH_FOLDER in rows.columns
        else repartition_by_month(rows, date_column)
    )
    return partitioned_df.write.partitionBy(MONTH_FOLDER)


def _write_schema_file(rows: DataFrame, version: Version) -> None:
    """Write an empty Parquet file that sorts first, so Spark can infer the schema even if the table has no rows."""
    rows.limit(0).write.parquet(
        str(version.folder / SCHEMA_BATCH / f"{MONTH_FOLDER}=1970-01-01")
    )


def _is_registered_as_view(version: Version) -> bool:
    return (
        version.details["kind"] == VIEW
        or "extends" in version.details
        or bool(version.details.get("by_month_of"))
    )


def _build_union_sql(version: Version) -> str:
    """Build a UNION ALL query over a version and its ancestors, cast to that version's schema."""
    types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(version.details["columns"])
    }
    types |= {MONTH_FOLDER: "date"} if version.details.get("by_month_of") else {}
    columns = ", ".join(
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in types.items()
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quoted(_get_location(v))}"
        for v in version.lineage()
    )


def _is_type_compatible(new_type: DataType, old_type: DataType) -> bool:
    """Return whether `old_type` equals or can be widened to `new_type`."""
    if not isinstance(old_type, NumericType) or not isinstance(
        new_type, DecimalType | DoubleType
    ):
        return new_type == old_type
    if isinstance(new_type, DoubleType):
        return True
    int_digits, scale = (
        (old_type.precision - old_type.scale, old_type.scale)
        if isinstance(old_type, DecimalType)
        else (19, 0)
    )
    return (
        not isinstance(old_type, DoubleType)
        and new_type.precision - new_type.scale >= int_digits
        and new_type.scale >= scale
    )
