"""A write-ahead log of the exports applied to a table.

The ledger is stored separately from the tables, so it survives overwrites, erasures and the cleanup of old
versions. It contains names, digests and record counts, but none of an export's values.

An entry is written before its change, and the change is committed together with the entry's receipt, which acts
as an idempotency key. The entry takes effect once confirmed. If a job is interrupted in between, the next one
checks the table for the receipt, so the ledger and the table stay consistent wherever the interruption occurred.

A retried append reuses the receipt of its unconfirmed entry. A table stores each receipt only once,
so no records are duplicated even if the first attempt was merely slow and is still running.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, astuple, dataclass, replace

from pyspark.sql import DataFrame

from retail_marts.functions.frames import create_local_df
from retail_marts.sources.csv_export import APPEND, REPLACE
from retail_marts.sources.warehouse import Warehouse

LEDGER_FOLDER = "_ledger"
ANNOUNCED, CONFIRMED = ".json", ".confirmed"


@dataclass(frozen=True)
class LedgerEntry:
    """Ledger metadata for an export. `content` is a digest of its header and records, and `order` of the row order."""

    export_name: str
    load_mode: str
    received: str | None
    content: str
    order: int | None
    records: int
    receipt: str = ""

    @property
    def identity(self) -> tuple:
        return self.export_name, self.load_mode, self.content, self.order

    def is_later_than(self, other: LedgerEntry) -> bool:
        """Compare by received date, then by name. Returns False if either entry has no received date."""
        if not (self.received and other.received):
            return False
        return (self.received, self.export_name) > (other.received, other.export_name)


class Ledger:
    """The ledger of one table, such as `raw.coupons`, with its `entries` in processing order."""

    def __init__(self, warehouse: Warehouse, table: str):
        self.warehouse, self.table = warehouse, table
        self._folder = warehouse.root / LEDGER_FOLDER / table
        file_names = {file.name for file in self._folder.children()}
        entry_ids = sorted(
            name.removesuffix(ANNOUNCED)
            for name in file_names
            if name.endswith(ANNOUNCED)
        )
        self._last_number = int(entry_ids[-1]) if entry_ids else 0
        self.entries: list[LedgerEntry] = []
        self._unfinished_appends: dict[tuple, str] = {}
        for entry_id, entry in zip(entry_ids, map(self._read, entry_ids), strict=True):
            if entry_id + CONFIRMED in file_names:
                self.entries.append(entry)
            elif self._shows(entry):
                self._confirm(entry_id, entry)
            elif entry.load_mode == APPEND:
                self._unfinished_appends[entry.identity] = entry_id

    def find(
        self, export: LedgerEntry, *, in_any_order: bool = False
    ) -> LedgerEntry | None:
        """Return the entry of a previously applied export with the same name, load mode and records, if any.

        Appends are matched against all earlier entries. Replaces and merges are treated as new again once
        different content has been applied under the same name, since the source has then reverted.
        """
        name_and_mode = export.export_name, export.load_mode
        candidates = [
            entry
            for entry in self.entries
            if (entry.export_name, entry.load_mode) == name_and_mode
        ]
        for entry in candidates if export.load_mode == APPEND else candidates[-1:]:
            if entry.content == export.content and (
                in_any_order or entry.order in (None, export.order)
            ):
                return entry
        return None

    def has_later(self, export: LedgerEntry, load_modes: Collection[str]) -> bool:
        """Return whether an export received after this one has been applied with one of `load_modes`."""
        return any(
            entry.load_mode in load_modes and entry.is_later_than(export)
            for entry in self.entries
        )

    def last_full_export(self) -> LedgerEntry | None:
        """Return the entry of the export that last replaced the table, if any."""
        return next(
            (entry for entry in reversed(self.entries) if entry.load_mode == REPLACE),
            None,
        )

    @contextmanager
    def recording(self, export: LedgerEntry) -> Iterator[str]:
        """Yield the receipt of a pending entry for the export, and confirm the entry if the block succeeds.

        The block must apply the export and store the receipt in one atomic step, either as the name of the
        appended batch or as the suffix of the new version's `source`.
        """
        entry_id = self._unfinished_appends.pop(
            export.identity, None
        ) or self._announce(export)
        entry = self._read(entry_id)
        yield entry.receipt
        self._confirm(entry_id, entry)

    def _announce(self, export: LedgerEntry) -> str:
        """Write a pending entry and return its sequential id.

        Raises `FileExistsError`, before any data is modified, if another job has written an entry in the meantime.
        """
        self._last_number += 1
        entry_id = f"{self._last_number:08d}"
        entry = replace(export, receipt=f"{entry_id}-{export.content}")
        (self._folder / (entry_id + ANNOUNCED)).write_text(
            json.dumps(asdict(entry), indent=2)
        )
        return entry_id

    def _read(self, entry_id: str) -> LedgerEntry:
        return LedgerEntry(
            **json.loads((self._folder / (entry_id + ANNOUNCED)).read_text())
        )

    def _confirm(self, entry_id: str, entry: LedgerEntry) -> None:
        with suppress(FileExistsError):
            (self._folder / (entry_id + CONFIRMED)).write_text("")
        self.entries.append(entry)

    def _shows(self, entry: LedgerEntry) -> bool:
        if not self.warehouse.exists(self.table):
            return False
        source = self.warehouse.current_version(self.table).source
        return str(source).endswith(entry.receipt) or self.warehouse.has_batch(
            self.table, entry.receipt
        )


def applied_exports(warehouse: Warehouse) -> DataFrame:
    """Return the entries of all ledgers, keyed by `table_name` and `step` (the processing order within a table)."""
    rows = [
        (folder.name, step, *astuple(entry))
        for folder in (warehouse.root / LEDGER_FOLDER).children()
        for step, entry in enumerate(Ledger(warehouse, folder.name).entries, start=1)
    ]
    schema = """table_name string, step int, export_name string, load_mode string, received string, content string,
        order long, records long, receipt string"""
    return create_local_df(warehouse.spark, rows, schema).drop("content", "order")
