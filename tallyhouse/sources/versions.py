"""Versioned output folders with atomic commits.

Overwriting a Parquet folder empties it first, so a failed job would leave readers with no data.
Instead, jobs write a new version next to the existing ones and then add a commit marker. Each
root supports a single writer at a time and any number of readers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallyhouse.sources.files import Folder

FULL = "full"
CHANGES = "changes"
# A single change set holding all changes since the last snapshot.
COMPACTED = "folded"
_COMMITTED = "_COMMITTED"


class TableVersion(NamedTuple):
    number: int
    kind: str
    name: str
    path: str


class VersionStore:
    """The versions under one root: full snapshots, each followed by any number of change sets."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = Folder(spark, root)

    @contextmanager
    def draft(self, kind: str = FULL) -> Iterator[TableVersion]:
        """Yield a new version to write to. Commit it if the block succeeds, otherwise delete it."""
        number = max((version.number for version in self._all()), default=0) + 1
        name = f"{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        path = self.folder.claim(name)
        try:
            yield TableVersion(number, kind, name, path)
        except BaseException:
            self.folder.release(name)
            raise
        self.folder.touch(f"{name}/{_COMMITTED}")

    def current(self) -> list[TableVersion]:
        """Return the latest committed snapshot and its active change sets, oldest first."""
        versions: list[TableVersion] = []
        for version in reversed(self._all()):
            already_compacted = (
                versions and versions[0].kind == COMPACTED and version.kind != FULL
            )
            if not already_compacted and self.folder.has(
                f"{version.name}/{_COMMITTED}"
            ):
                versions.insert(0, version)
                if version.kind == FULL:
                    break
        return versions

    def latest(self) -> str:
        """Return the path of the latest snapshot, or raise FileNotFoundError if there is none."""
        if versions := self.current():
            return versions[0].path
        raise FileNotFoundError(
            f"nothing complete has been written under {self.folder.path}"
        )

    def superseded(self) -> list[TableVersion]:
        """Return the obsolete versions, which new readers no longer use."""
        current_versions = self.current()
        older_versions = [
            v
            for v in self._all()
            if current_versions and v.number < current_versions[-1].number
        ]
        return [v for v in older_versions if v not in current_versions]

    def release_superseded(self) -> None:
        """Delete only the superseded versions that this instance created."""
        for version in self.superseded():
            self.folder.release(version.name)

    def _all(self) -> list[TableVersion]:
        versions = []
        for name in self.folder.names():
            match name.split("-"):
                case [number, kind, _] if number.isdigit() and kind in (
                    FULL,
                    CHANGES,
                    COMPACTED,
                ):
                    versions.append(
                        TableVersion(int(number), kind, name, self.folder / name)
                    )
        return versions
