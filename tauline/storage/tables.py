"""Versioned tables with atomic commits.

Every write goes to a new numbered folder, such as ``labels/000002-snapshot``, and is committed
once its ``_SUCCESS`` marker exists. A job that fails mid-write therefore leaves the previous
version readable, and a rerun supersedes that version without deleting any files.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter

from tauline.concurrency import run_concurrently
from tauline.storage.location import Location

SNAPSHOT = "snapshot"
_MARKER = "_SUCCESS"
_FOLDER_NAME = re.compile(r"(\d{6,})-(\w+)")


class Commit(NamedTuple):
    """The sequence number, label and folder of a single write."""

    number: int
    label: str
    folder: Location


def _list_write_attempts(location: Location) -> list[Commit]:
    matches = filter(None, map(_FOLDER_NAME.fullmatch, location.children()))
    return sorted(
        (Commit(int(match[1]), match[2], location / match[0]) for match in matches),
        reverse=True,
    )


def iter_commits(location: Location) -> Iterator[Commit]:
    """Iterate over the completed commits under ``location``, newest first. Success markers are checked lazily."""
    return (
        attempt
        for attempt in _list_write_attempts(location)
        if (attempt.folder / _MARKER).exists()
    )


def is_published(location: Location) -> bool:
    """Return whether ``location`` has at least one completed commit."""
    return any(iter_commits(location))


def _get_next_commit_folder(location: Location, label: str) -> Location:
    latest_number = max(
        (attempt.number for attempt in _list_write_attempts(location)), default=0
    )
    return location / f"{latest_number + 1:06d}-{label}"


def _create_writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )


def commit_rows(
    frame: DataFrame, location: Location, label: str, *partitions: str
) -> DataFrame:
    """Write ``frame`` as the next commit under ``location`` and return the written rows."""
    path = _get_next_commit_folder(location, label).path
    _create_writer(frame).parquet(path, partitionBy=list(partitions) or None)
    return location.spark.read.schema(frame.schema).parquet(path)


def get_current_folder(location: Location) -> Location:
    """Return the folder of the latest committed snapshot under ``location``."""
    for commit in iter_commits(location):
        if commit.label == SNAPSHOT:
            return commit.folder
    raise FileNotFoundError(f"Nothing has been published under {location.path}")


def list_superseded_folders(location: Location) -> list[Location]:
    """List the folders older than the current snapshot. A retention job may delete them once they have no readers."""
    snapshot_number = next(
        (
            commit.number
            for commit in iter_commits(location)
            if commit.label == SNAPSHOT
        ),
        0,
    )
    return [
        attempt.folder
        for attempt in _list_write_attempts(location)
        if attempt.number < snapshot_number
    ]


def publish(frame: DataFrame, location: Location, *partitions: str) -> DataFrame:
    """Replace the Parquet table at ``location``, partitioned by ``partitions``, and return the written rows."""
    return commit_rows(frame, location, SNAPSHOT, *partitions)


def publish_all(location: Location, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """:func:`publish` several tables concurrently, each to the subfolder named by its keyword."""
    write_tasks = (
        partial(publish, frame, location / name) for name, frame in tables.items()
    )
    return dict(
        zip(tables, run_concurrently(location.spark, *write_tasks), strict=True)
    )


def read_published(location: Location) -> DataFrame:
    """Read the current snapshot of a table written by :func:`publish`."""
    return location.spark.read.parquet(get_current_folder(location).path)


def publish_csv(frame: DataFrame, location: Location) -> DataFrame:
    """Replace the CSV export at ``location`` and read it back, validating the header of each file."""
    path = _get_next_commit_folder(location, SNAPSHOT).path
    _create_writer(frame).csv(path, header=True, escape='"')
    reader = location.spark.read.schema(frame.schema)
    return reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


@contextmanager
def new_snapshot(location: Location) -> Iterator[Location]:
    """Yield a new snapshot folder under ``location`` and commit it if the block exits without an error."""
    folder = _get_next_commit_folder(location, SNAPSHOT)
    yield folder
    (folder / _MARKER).create(b"")


def publish_file(content: bytes, location: Location, filename: str) -> None:
    """Publish a small file as a new snapshot under ``location``."""
    with new_snapshot(location) as folder:
        (folder / filename).create(content)


class BatchTable:
    """An append-only table of numbered batches with exactly-once semantics.

    Rewriting a batch, for example after a job restart, supersedes the previous attempt.
    """

    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = schema

    def _folders(self, batch_ids: Collection[int] | None = None) -> dict[int, Location]:
        oldest_first = reversed(_list_write_attempts(self.location))
        attempts = (
            (int(attempt.label.removeprefix("batch_")), attempt.folder)
            for attempt in oldest_first
        )
        selected = (
            (batch_id, folder)
            for batch_id, folder in attempts
            if batch_ids is None or batch_id in batch_ids
        )
        return {
            batch_id: folder
            for batch_id, folder in selected
            if (folder / _MARKER).exists()
        }

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return sorted(self._folders())

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` and return the written rows."""
        return commit_rows(rows, self.location, f"batch_{batch_id}")

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_ids`` if given, without accessing other batch folders."""
        paths = [folder.path for folder in self._folders(batch_ids).values()]
        return self.location.spark.read.schema(self.schema).parquet(*paths)
