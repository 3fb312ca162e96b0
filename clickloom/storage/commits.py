"""Commit markers: small files, written after the data, that record the active directories and committed deliveries."""

import json
from collections.abc import Sequence
from threading import RLock
from typing import NamedTuple

from pyspark.sql import SparkSession

from clickloom.storage.folders import Folder


class Delivery(NamedTuple):
    """Idempotency key for an input batch: its source and an increasing per-source number, such as a batch ID."""

    source: str
    number: int = 0


class Change(NamedTuple):
    """The directories that a commit adds to and removes from a table."""

    table: str
    added: Sequence[str] = ()
    outdated: Sequence[str] = ()


class Marker(NamedTuple):
    """The state at a commit: each table's active directories and the last delivery committed from each source."""

    version: int
    folders: dict[str, list[str]]
    deliveries: dict[str, int]

    def has_taken(self, delivery: Delivery | None) -> bool:
        return delivery is not None and delivery.number <= self.deliveries.get(
            delivery.source, -1
        )

    def after(self, changes: Sequence[Change], delivery: Delivery | None) -> "Marker":
        folders = dict(self.folders)
        for table, added, outdated in changes:
            if not set(outdated) <= set(folders.get(table, [])):
                raise CommitConflict(f"another job has replaced some of {outdated}")
            folders[table] = [
                *(name for name in folders.get(table, []) if name not in outdated),
                *added,
            ]
        return Marker(
            self.version + 1,
            folders,
            self.deliveries | dict([delivery] if delivery else []),
        )


class CommitConflict(RuntimeError):
    """A concurrent job replaced the same directories first. Nothing was committed, so it is safe to retry."""


class CommitLog:
    """Versioned commit markers for a store whose tables commit together. Each marker holds the full state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, f"{path}/_commits")
        self._newest = Marker(0, {}, {})
        self._lock = RLock()

    def newest(self) -> Marker:
        """Return the latest marker, using exponential search to avoid a directory listing."""
        with self._lock:
            version, step = self._newest.version, 1
            while step:
                found = self._folder.has(_name(version + step))
                version, step = (
                    (version + step, step * 2) if found else (version, step // 2)
                )
            if version > self._newest.version:
                self._newest = Marker(
                    **json.loads(self._folder.read_text(_name(version)))
                )
            return self._newest

    def commit(
        self, changes: Sequence[Change], delivery: Delivery | None = None
    ) -> None:
        """Commit all changes atomically, unless the delivery is already committed."""
        with self._lock:
            while not (current_marker := self.newest()).has_taken(delivery):
                next_marker = current_marker.after(changes, delivery)
                if self._folder.create_text(
                    _name(next_marker.version), json.dumps(next_marker._asdict())
                ):
                    self._newest = next_marker
                    return
                if self.newest() is current_marker:
                    raise OSError(
                        f"cannot write marker {next_marker.version} in {self._folder.path}"
                    )


def _name(version: int) -> str:
    return f"{version // 1_000}/{version}.json"
