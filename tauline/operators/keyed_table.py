"""Upserts on a Parquet table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tauline.operators.reshape import latest_per_key
from tauline.operators.skew import lookup
from tauline.storage.location import Location
from tauline.storage.scratch import materialize
from tauline.storage.tables import (
    SNAPSHOT,
    commit_rows,
    iter_commits,
    is_published,
    publish,
)

_CHANGES = "changes"


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest version for each key.

    A merge writes only the changed rows, and :meth:`read` applies them to the latest snapshot.
    Conflicts are resolved by version alone, so merges are idempotent and order-independent.
    Snapshot rows with a null version are superseded by any change to their key, and may contain
    duplicate keys until then. After ``max_pending`` merges, the changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str],
        max_pending: int = 32,
    ):
        self.location = location
        self.schema = schema
        self.keys = list(keys)
        self.version = list(version)
        self.max_pending = max_pending

    def load(self, rows: DataFrame) -> None:
        """Replace the base data with ``rows``, whose versions are null. Previously merged changes take precedence."""
        if is_published(self.location):
            changed_rows = materialize(self._versioned(self.read()))
            rows = changed_rows.unionByName(
                lookup(rows, changed_rows.select(*self.keys), self.keys, "left_anti")
            )
        publish(rows, self.location)

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, whose versions must not be null, and return the committed rows."""
        committed_rows = commit_rows(changes, self.location, _CHANGES)
        if len(self._paths()[1]) >= self.max_pending:
            self.compact()
        return committed_rows

    def compact(self) -> DataFrame:
        """Compact the pending changes into a new snapshot and return its rows."""
        return publish(self.read(), self.location)

    def read(self) -> DataFrame:
        """Return the latest snapshot with the pending changes applied."""
        snapshot_paths, change_paths = self._paths()
        snapshot = self._scan(snapshot_paths)
        changes = self._scan(change_paths)
        if not change_paths:
            return snapshot
        if not snapshot_paths:
            return latest_per_key(changes, self.keys, self.version)
        changed_keys = changes.select(*self.keys).distinct()
        unchanged_rows = lookup(snapshot, changed_keys, self.keys, "left_anti")
        matched_rows = self._versioned(snapshot).join(
            changed_keys, self.keys, "left_semi"
        )
        latest_rows = latest_per_key(
            changes.unionByName(matched_rows), self.keys, self.version
        )
        return latest_rows.unionByName(unchanged_rows)

    def _versioned(self, rows: DataFrame) -> DataFrame:
        return rows.filter(" AND ".join(f"{name} IS NOT NULL" for name in self.version))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.location.spark.read.schema(self.schema).parquet(*paths)

    def _paths(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the changes committed after it."""
        change_paths = []
        for commit in iter_commits(self.location):
            if commit.label == SNAPSHOT:
                return [commit.folder.path], change_paths
            change_paths.append(commit.folder.path)
        return [], change_paths
