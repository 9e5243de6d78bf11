"""Helpers for starting streaming queries, deduplicating streams and upserting results into tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tauline.functions.sql import with_sql_columns
from tauline.operators.keyed_table import KeyedTable
from tauline.sources.schemas import TableSchema
from tauline.storage.location import Location

# Limits how much is reprocessed after a restart; remaining files go into subsequent micro-batches.
MAX_FILES_PER_BATCH = 10_000

# Starting a query temporarily modifies the session config, so two threads must not do it concurrently.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(NamedTuple):
    """A streaming query and a function that reads its current stored result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.result()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a streaming DataFrame."""
    if Location(spark, path).is_file():
        # The file source only accepts folders and globs, so convert a single file path to a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return (
        spark.readStream.schema(schema.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch. This keeps a heavily duplicated key from overloading its state partition.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(batch.num_rows))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in the block, without overriding existing session config."""
    prefix = "spark.sql.streaming.stateStore"
    defaults = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        # The state partition count is fixed when a query first starts. Spark's default of 200 would
        # overload a single machine and underutilize a cluster.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    missing_conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_conf:
            spark.conf.unset(name)


def start_stream(
    stream_df: DataFrame,
    output: Location,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from the checkpoint under ``output``.

    After a restart the last batch may be replayed with the same ID, so ``process_batch`` must be idempotent.
    With a trigger ``interval`` such as ``"1 minute"`` the query runs until stopped; otherwise it terminates
    after processing the files available at startup.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, _use_state_store_defaults(stream_df.sparkSession):
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", (output / "checkpoint").path).start()


def start_upsert_stream(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output: Location,
    interval: str | None,
) -> StreamJob:
    """Upsert a streaming aggregation into the ``current`` table, writing only the changed keys."""
    schema = f"{aggregated_df.schema.toDDL()}, batch_id bigint"
    table = KeyedTable(output / "current", schema, keys, version=["batch_id"])

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.merge(with_sql_columns(updates_df, batch_id=f"{batch_id}L"))

    return StreamJob(
        start_stream(aggregated_df, output, upsert_batch, "update", interval),
        lambda: table.read().drop("batch_id"),
    )
