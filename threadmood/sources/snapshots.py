"""Publish outputs as atomic snapshots so that readers never see partial writes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from threadmood.sources import storage

_COMMIT_MARKER_SUFFIX = ".done"


@dataclass(frozen=True)
class SnapshotStore:
    """Versioned, immutable snapshot directories under ``root``. Supports one writer at a time.

    A snapshot is committed by creating an empty marker file next to its directory. This is atomic
    even on object stores, so a failure at any point leaves earlier snapshots intact. Cleanup of old
    and uncommitted directories is left to the storage retention policy.
    """

    spark: SparkSession
    root: str

    def _published(self, prefix: str) -> list[str]:
        markers = storage.glob_basenames(
            self.spark, f"{self.root}/{prefix}*{_COMMIT_MARKER_SUFFIX}"
        )
        return [
            f"{self.root}/{name.removesuffix(_COMMIT_MARKER_SUFFIX)}"
            for name in markers
        ]

    def history(self) -> list[str]:
        """Return the paths of all committed snapshots, oldest first."""
        return self._published("")

    def ledger(self, base_table: str, delta_table: str) -> list[str]:
        """Return the paths of the latest ``base_table``, if any, and each later ``delta_table``."""
        delta_paths = []
        for snapshot in reversed(self.history()):
            if storage.exists(self.spark, f"{snapshot}/{base_table}"):
                return [f"{snapshot}/{base_table}", *delta_paths]
            delta_paths.append(f"{snapshot}/{delta_table}")
        return delta_paths

    def latest(self) -> str | None:
        """Return the path of the latest committed snapshot, or None if there is none."""
        return max(self.history(), default=None)

    def current(self) -> str:
        """Return the path of the latest committed snapshot, or raise FileNotFoundError."""
        snapshot_path = self.latest()
        if snapshot_path is None:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        return snapshot_path

    def find(self, version: int) -> str | None:
        """Return the path of the committed snapshot with this version, or None if there is none."""
        return max(self._published(f"{version:010d}-"), default=None)

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new snapshot path to write to, and commit it if the block exits without an error."""
        if version is None:
            latest = self.latest()
            version = (
                int(latest.rpartition("/")[2].partition("-")[0]) + 1 if latest else 0
            )
        snapshot_path = f"{self.root}/{version:010d}-{uuid.uuid4().hex[:8]}"
        yield snapshot_path
        if self.find(version):
            raise FileExistsError(
                f"another run published snapshot {version} of {self.root}"
            )
        storage.create_marker(self.spark, snapshot_path + _COMMIT_MARKER_SUFFIX)
