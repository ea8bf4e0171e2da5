"""Versioned storage that replaces data without overwriting files.

Each write goes to a new numbered folder and is committed by adding a small marker file. Readers use
the highest committed version, so partial writes are never visible, failed writes have no effect, and
files left by interrupted writes are ignored. Concurrent writers to a folder are not supported. This
module never deletes data; `superseded` lists the folders that a retention policy may remove.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from retail_marts.sources.paths import SharedPath

PUBLISH_MARKER_FILE = "_published.json"


@dataclass(frozen=True)
class Version:
    folder: SharedPath
    details: dict[str, Any]

    @property
    def made_at(self) -> datetime:
        return datetime.fromisoformat(self.details["made_at"])

    @property
    def source(self) -> Any:
        """Provenance metadata recorded by the writer."""
        return self.details.get("source")

    def lineage(self) -> list[Version]:
        """Return this version and its ancestors, newest first. The `extends` key names the parent version's folder."""
        if "extends" not in self.details:
            return [self]
        return [
            self,
            *Version.read(self.folder.sibling(self.details["extends"])).lineage(),
        ]

    @classmethod
    def read(cls, folder: SharedPath) -> Version:
        return cls(folder, json.loads((folder / PUBLISH_MARKER_FILE).read_text()))

    def publish(self) -> None:
        (self.folder / PUBLISH_MARKER_FILE).write_text(
            json.dumps(self.details, indent=2)
        )


class VersionedFolder:
    def __init__(self, folder: SharedPath):
        self.folder = folder

    def draft(self, **details: Any) -> Version:
        """Return a draft of the next version. Write the data to its folder, then publish it."""
        last_number = max(
            (int(folder.name[1:]) for folder in self._folders()), default=0
        )
        return Version(
            self.folder / f"v{last_number + 1:08d}",
            {"made_at": datetime.now(UTC).isoformat(), **details},
        )

    def history(self) -> Iterator[Version]:
        """Yield the published versions, newest first."""
        for folder in reversed(self._folders()):
            if (folder / PUBLISH_MARKER_FILE).exists():
                yield Version.read(folder)

    def current(self) -> Version | None:
        return next(self.history(), None)

    def superseded(self) -> list[SharedPath]:
        """List the folders, published or not, that predate the current version and are not in its lineage."""
        current = self.current()
        active = (
            {version.folder.name for version in current.lineage()} if current else {""}
        )
        return [
            folder
            for folder in self._folders()
            if folder.name < max(active) and folder.name not in active
        ]

    def _folders(self) -> list[SharedPath]:
        return [
            child
            for child in self.folder.children()
            if re.fullmatch(r"v\d{8}", child.name)
        ]
