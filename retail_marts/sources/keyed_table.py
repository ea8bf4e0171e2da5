"""Merge-on-read upserts for plain Parquet, which does not support MERGE.

Each batch writes only its changed rows, and `read` merges these deltas with the latest snapshot. A
table can be partitioned by day, with a snapshot and deltas per partition, so a batch reads and rewrites
only the affected partitions regardless of history size. Each batch is a version (see `versions`) whose
marker lists the folders of every partition, so commits are atomic and a restarted job can detect them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import StructType

from retail_marts.functions.frames import create_local_df, union_by_name
from retail_marts.sources.paths import SharedPath
from retail_marts.sources.versions import VersionedFolder

TOMBSTONE_COLUMN = "_removed"
COMPACTION_INTERVAL = 32

DAY_FOLDER, NO_DAY = "stored_day", "none"

Days = Iterable[date | None]


class KeyedTable:
    def __init__(
        self,
        folder: SharedPath,
        columns: str,
        keys: Sequence[str],
        day: str | None = None,
        full_copy_every: int = COMPACTION_INTERVAL,
    ):
        """Open a table with one row per day and `keys` (null-safe). Without keys, the table is append-only.

        `day` is a SQL expression for a row's partition date, which may be null. A partition is
        compacted after every `full_copy_every` changes, which bounds the number of deltas a read
        has to merge. Concurrent writers are not supported.
        """
        self.folder = folder
        self.keys = list(keys)
        self.full_copy_every = full_copy_every
        self.schema = StructType.fromDDL(columns)
        self._stored_schema = StructType.fromDDL(
            f"{columns}, {TOMBSTONE_COLUMN} boolean, _batch long, _day string"
        )
        self._day = day
        self._versions = VersionedFolder(folder)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._state()["batch"]

    def days(self) -> list[date]:
        """Return the sorted dates of all partitions that have ever held a row."""
        return sorted(
            date.fromisoformat(day) for day in self._state()["days"] if day != NO_DAY
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to `days`. Files in other partitions are not listed."""
        folders_by_day = self._state()["days"]
        selected_days = (
            folders_by_day.keys()
            if days is None
            else {str(day or NO_DAY) for day in days} & folders_by_day.keys()
        )
        return self._overlay([folders_by_day[day] for day in selected_days]).select(
            *self.schema.names
        )

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert rows, which must have unique keys. Rows where `TOMBSTONE_COLUMN` is true delete their key.

        Batch IDs must increase. Replaying a committed batch is a no-op.
        """
        state = self._state()
        if batch_id <= state["batch"]:
            return
        folders_by_day = state["days"]
        draft = self._versions.draft(batch=batch_id, days=folders_by_day)
        metadata_columns = {
            TOMBSTONE_COLUMN: (
                col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
            ),
            "_batch": lit(batch_id),
            "_day": expr(f"coalesce(string({self._day or 'NULL'}), '{NO_DAY}')"),
        }
        for day, folder in self._write(
            df.withColumns(metadata_columns), f"{draft.folder.name}/changes"
        ).items():
            folders_by_day.setdefault(day, []).append(folder)
        if to_compact := [
            folders
            for folders in folders_by_day.values()
            if len(folders) > self.full_copy_every
        ]:
            compacted_df = self._overlay(to_compact)
            for folders in to_compact:
                folders.clear()
            for day, folder in self._write(
                compacted_df, f"{draft.folder.name}/copies"
            ).items():
                folders_by_day[day].append(folder)
        draft.publish()

    def accumulate(
        self, batch_id: int, df: DataFrame, *aggs: Column, days: Days | None = None
    ) -> None:
        """For each key in `df`, upsert `aggs` computed over its new rows and its existing row, looked up in `days`."""
        combined_df = union_by_name(
            df.withColumn("_arrived", lit(True)), self.read(days)
        )
        self.upsert(
            batch_id,
            combined_df.groupBy(*self.keys)
            .agg(*aggs, F.max("_arrived").alias("_arrived"))
            .filter("_arrived"),
        )

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by compaction. They are safe to delete once running queries have finished."""
        active_paths = {
            str(self.folder / path)
            for folders in self._state()["days"].values()
            for path in folders
        }
        superseded = []
        for version in self._versions.superseded():
            version_paths = {
                str(partition)
                for subfolder in version.children()
                for partition in subfolder.children()
            }
            superseded += (
                sorted(version_paths - active_paths)
                if version_paths & active_paths
                else [str(version)]
            )
        return superseded

    def _state(self) -> dict:
        """Return the manifest: the latest `batch` ID and, in `days`, each partition's base and delta folders."""
        current = self._versions.current()
        return current.details if current else {"batch": -1, "days": {}}

    def _write(self, df: DataFrame, path: str) -> dict[str, str]:
        df = df.to(self._stored_schema).withColumn(DAY_FOLDER, col("_day"))
        output_df = df.hint("rebalance", DAY_FOLDER) if self._day else df
        output_df.write.partitionBy(DAY_FOLDER).parquet(str(self.folder / path))
        return {
            child.name.partition("=")[2]: f"{path}/{child.name}"
            for child in (self.folder / path).children()
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.folder.spark, [], self._stored_schema)
        reader = self.folder.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(str(self.folder / path) for path in paths))

    def _overlay(self, days: Sequence[Sequence[str]]) -> DataFrame:
        """Merge base and delta files, scanning each file once and shuffling only the partitions that have deltas."""
        merge_paths = [
            path
            for folders in days
            if self.keys and len(folders) > 1
            for path in folders
        ]
        df = self._read(
            sorted(
                {path for folders in days for path in folders}.difference(merge_paths)
            )
        )
        if merge_paths:
            recency_rank = row_number().over(
                Window.partitionBy("_day", *self.keys).orderBy(desc("_batch"))
            )
            df = df.union(
                self._read(merge_paths)
                .withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        return df.filter(~col(TOMBSTONE_COLUMN))
