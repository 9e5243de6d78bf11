"""Sharded corpus-wide lookups for every word, n-gram or symbol of every document.

A join with one row per occurrence would be several times the size of the corpus, and would skew
all occurrences of a hot key onto one task. Instead, documents are partitioned into shards that fit
in a task's memory. Each shard sends one request per distinct key, with its local counts
pre-aggregated. Requests are hash-partitioned by key into as many buckets as there are shards.
Responses come back in request order, so they carry neither keys nor positions.

All data for one (shard, bucket) pair is serialized into a single row. Shard assignment depends
only on the document ids, so a retried task produces identical output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from tauline.llm.words import (
    to_binary_array,
    extend_hashes,
    mix,
    positions_within_groups,
    to_bytes_and_offsets,
    run_start_mask,
)

SHARD_BYTES = 6 << 20
# Limits how much one task sorts, and recomputes on failure, even if few shuffle partitions are configured.
SHARDS_PER_TASK = 64
MESSAGE_SCHEMA = "shard int, bucket int, payload binary"
# Per-row overhead on top of the text, so that a shard of empty texts is also bounded in size.
_ROW_BYTES = 16
_WORD_BYTES = 4

Columns = Sequence[np.ndarray]
ByteWidths = tuple[int, ...]


def serialize_columns(
    columns: Columns, widths: ByteWidths, offsets: np.ndarray
) -> pa.Array:
    """Serialize each row range into one payload, keeping the low ``widths`` bytes of each integer column.

    Bytes of equal significance are stored contiguously, so the high bytes compress away in the shuffle.
    """
    sizes = np.diff(offsets)
    stride = np.repeat(sizes, sizes)
    positions = np.repeat(offsets[:-1] * sum(widths), sizes) + positions_within_groups(
        sizes
    )
    data = np.zeros(offsets[-1] * sum(widths), dtype=np.uint8)
    for column, width in zip(columns, widths, strict=True):
        values = column.astype("<u8")
        used_bytes = min(width, math.ceil(int(values.max(initial=0)).bit_length() / 8))
        for byte_plane in values.view(np.uint8).reshape(-1, 8).T[:used_bytes]:
            data[positions] = byte_plane
            positions += stride
        positions += (width - used_bytes) * stride
    return to_binary_array(data, offsets * sum(widths))


def unpack(payloads: pa.ChunkedArray, widths: ByteWidths) -> list[np.ndarray]:
    """Deserialize the payloads into unsigned 64-bit columns, concatenated in payload order."""
    data, offsets = to_bytes_and_offsets(payloads)
    sizes = np.diff(offsets) // sum(widths)
    stride, positions = np.repeat(sizes, sizes), np.repeat(
        offsets[:-1], sizes
    ) + positions_within_groups(sizes)
    columns = [np.zeros(len(positions), dtype="<u8") for _ in widths]
    for column, width in zip(columns, widths, strict=True):
        for byte_plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            byte_plane[:] = data.take(positions)
            positions += stride
    return columns


def build_messages(
    shard: np.ndarray | int, bucket: np.ndarray | int, payloads: pa.Array
) -> pa.Table:
    """Build a ``MESSAGE_SCHEMA`` table from the non-empty payloads."""
    shard, bucket = (
        np.broadcast_to(ids, len(payloads)).astype(np.int32) for ids in (shard, bucket)
    )
    messages = pa.table({"shard": shard, "bucket": bucket, "payload": payloads})
    return messages.filter(pc.greater(pc.binary_length(payloads), 0))


class DistinctRows(NamedTuple):
    """The distinct rows of a set of integer columns, sorted by their ``hashes``.

    ``sample`` holds the index of one representative row per group, and ``inverse`` maps each input row to its group.
    """

    hashes: np.ndarray
    sample: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of_hashes(cls, hashes: np.ndarray, *columns: np.ndarray) -> DistinctRows:
        """Group rows by ``hashes``, using ``columns`` to resolve hash collisions."""
        order = np.argsort(hashes)
        is_group_start = run_start_mask(hashes[order])
        if (
            columns
            and (
                run_start_mask(*(column[order] for column in columns)) != is_group_start
            ).any()
        ):
            order = np.lexsort((*columns, hashes))
            is_group_start = run_start_mask(*(column[order] for column in columns))
        inverse = np.empty(len(order), dtype=np.int64)
        inverse[order] = np.cumsum(is_group_start) - 1
        return cls(hashes[order[is_group_start]], order[is_group_start], inverse)

    @classmethod
    def of(cls, *columns: np.ndarray) -> DistinctRows:
        """Group rows by their exact values."""
        return cls.of_hashes(mix(reduce(extend_hashes, map(mix, columns))), *columns)

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return the sum of ``values`` per group, or the row count if no values are given."""
        return np.bincount(self.inverse, values, len(self.sample)).astype(np.int64)

    def minima(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum of ``values`` per group."""
        group_min = values[self.sample]
        np.minimum.at(group_min, self.inverse, values)
        return group_min


class ShardExchange(NamedTuple):
    """A request/response exchange between shards and buckets.

    ``ask(rows, *previous_responses)`` returns the ascending hashes of a shard's distinct keys and
    the request columns for them. ``respond(bucket, *columns)`` receives those columns from all
    shards and returns response columns of the same length. ``question`` and ``answer`` are the
    byte widths of the request and response columns.
    """

    ask: Callable[..., tuple[np.ndarray, Columns]]
    question: ByteWidths
    respond: Callable[..., Columns]
    answer: ByteWidths


@dataclass(frozen=True)
class ShardedDataset:
    """``rows`` with a ``shard`` id below ``count``, plus the responses the shards have received so far."""

    rows: DataFrame
    count: int
    answers: tuple[tuple[DataFrame, ByteWidths], ...] = ()

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedDataset:
        """Hash-partition rows by ``doc_id`` into shards of about ``shard_bytes`` of text, at least one per core.

        A task needs about 40 times that much memory. Above roughly ten terabytes, shard size grows with the
        square root of the corpus size: with more shards than words per shard, one hot key would dominate its bucket.
        """
        total_bytes = (
            docs.selectExpr(
                f"sum({_ROW_BYTES} + coalesce(octet_length(text), 0))"
            ).first()[0]
            or 0
        )
        n_shards = min(
            math.ceil(total_bytes / shard_bytes), math.isqrt(total_bytes // _WORD_BYTES)
        )
        n_shards = max(n_shards, docs.sparkSession.sparkContext.defaultParallelism)
        return cls(
            docs.selectExpr(f"int(pmod(xxhash64(doc_id), {n_shards})) AS shard", "*"),
            n_shards,
        )

    def _grouped(self, df: DataFrame, id_col: str) -> GroupedData:
        """Group by shard or bucket id, assigning ids to partitions round-robin; hashing would skew the load."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(shuffle_partitions, math.ceil(self.count / SHARDS_PER_TASK))
        return df.repartitionById(n_partitions, id_col).groupBy(id_col)

    def receiving(self, responses_df: DataFrame, widths: ByteWidths) -> ShardedDataset:
        """Return a copy with one more set of responses, given as ``MESSAGE_SCHEMA`` rows."""
        return replace(self, answers=(*self.answers, (responses_df, widths)))

    def consult(self, exchange: ShardExchange) -> ShardedDataset:
        """Return a copy with the responses from ``exchange`` appended."""
        n_buckets = self.count

        def build_requests(rows: pa.Table, *responses: Columns) -> pa.Table:
            hashes, columns = exchange.ask(rows, *responses)
            buckets = (hashes >> 32) * n_buckets >> 32
            bucket_starts = np.flatnonzero(run_start_mask(buckets))
            payloads = serialize_columns(
                columns, exchange.question, np.append(bucket_starts, len(hashes))
            )
            return build_messages(
                rows["shard"][0].as_py(), buckets[bucket_starts], payloads
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            requests, bucket = requests.sort_by("shard"), requests["bucket"][0].as_py()
            columns = exchange.respond(
                bucket, *unpack(requests["payload"], exchange.question)
            )
            offsets = to_bytes_and_offsets(requests["payload"])[1] // sum(
                exchange.question
            )
            return build_messages(
                requests["shard"].to_numpy(),
                bucket,
                serialize_columns(columns, exchange.answer, offsets),
            )

        responses_df = self._grouped(
            self.apply(build_requests, MESSAGE_SCHEMA), "bucket"
        ).applyInArrow(build_responses, MESSAGE_SCHEMA)
        return self.receiving(responses_df, exchange.answer)

    def apply(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func(rows, *responses)`` to each non-empty shard and return the combined results."""
        widths = [response_widths for _, response_widths in self.answers]
        if not widths:
            return self._grouped(self.rows, "shard").applyInArrow(
                lambda rows: func(rows), schema
            )

        def apply_with_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("bucket")
            payloads = (
                responses["payload"].filter(pc.equal(responses["topic"], topic))
                for topic in range(len(widths))
            )
            return func(rows, *map(unpack, payloads, widths))

        topic_dfs = (
            df.withColumn("topic", lit(topic))
            for topic, (df, _) in enumerate(self.answers)
        )
        grouped_responses = self._grouped(
            reduce(DataFrame.unionByName, topic_dfs), "shard"
        )
        return (
            self._grouped(self.rows, "shard")
            .cogroup(grouped_responses)
            .applyInArrow(apply_with_responses, schema)
        )
