"""Per-document sets of word shingles, ordered by document frequency."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tauline.llm.corpus import select_id_and_text, deduplicate_by_id
from tauline.llm.shards import Columns, DistinctRows, ShardExchange, ShardedDataset
from tauline.llm.words import (
    WordSpans,
    sizes_to_offsets,
    extend_hashes,
    mix,
    positions_within_groups,
    run_start_mask,
)

# Few shingles repeat within a shard, so smaller shards save memory without increasing shuffle volume.
SHARD_BYTES = 3 << 20
_SHINGLE_SETS_SCHEMA = (
    "doc_id bigint, size int, shared array<bigint>, spread array<tinyint>"
)


class _ShingleMemberships(NamedTuple):
    """A shard's distinct shingle ``hashes``, plus a document index (``owner``) and ``shingle`` index per set element."""

    hashes: np.ndarray
    owner: np.ndarray
    shingle: np.ndarray

    @classmethod
    def read(cls, length: int, rows: pa.Table) -> _ShingleMemberships:
        words = WordSpans.split(pc.ascii_lower(rows["text"]))
        counts = np.maximum(words.counts - length + 1, words.counts > 0)
        starts = np.repeat(words.bounds[:-1], counts) + positions_within_groups(counts)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], length), 0
        )
        doc_idx = np.repeat(np.arange(len(counts)), counts)
        starts += doc_idx * length
        hashes = padded_hashes[starts]
        for offset in range(1, length):
            hashes = extend_hashes(hashes, padded_hashes[offset:][starts])
        shingles = DistinctRows.of_hashes(mix(hashes))
        pairs = np.sort(doc_idx << 32 | shingles.inverse)
        pairs = pairs[run_start_mask(pairs)]
        return cls(shingles.hashes, pairs >> 32, pairs & 0xFFFFFFFF)


def _emit_shingle_counts(length: int, rows: pa.Table) -> tuple[np.ndarray, Columns]:
    memberships = _ShingleMemberships.read(length, rows)
    return memberships.hashes, (memberships.hashes, np.bincount(memberships.shingle))


def _log_document_frequency(
    _bucket: int, keys: np.ndarray, counts: np.ndarray
) -> Columns:
    """Return ``floor(log2(document frequency))`` for each shingle.

    Only half of the hash is sent. A collision within a bucket overestimates a count equally for
    all requesting shards, which changes the shingle order but not the results.
    """
    shingles = DistinctRows.of_hashes(keys)
    return [np.log2(shingles.sums(counts)).astype(np.int64)[shingles.inverse]]


def _build_ordered_sets(
    length: int, percent: int, rows: pa.Table, answer: Columns
) -> pa.Table:
    hashes, doc_idx, shingle_idx = _ShingleMemberships.read(length, rows)
    log_doc_freq = answer[0].astype(np.int8)[shingle_idx]
    set_sizes = np.bincount(doc_idx, minlength=len(rows))
    n_shared = np.bincount(doc_idx[log_doc_freq > 0], minlength=len(rows))
    n_shared *= 100 * n_shared >= percent * set_sizes
    shared_idx = np.flatnonzero((log_doc_freq > 0) & (n_shared > 0)[doc_idx])
    shared_idx = shared_idx[np.lexsort((log_doc_freq[shared_idx], doc_idx[shared_idx]))]
    columns = {
        "doc_id": rows["doc_id"],
        "size": set_sizes.astype(np.int32),
        "shared": pa.ListArray.from_arrays(
            sizes_to_offsets(n_shared), hashes[shingle_idx[shared_idx]].view(np.int64)
        ),
        "spread": pa.ListArray.from_arrays(
            sizes_to_offsets(n_shared), log_doc_freq[shared_idx]
        ),
    }
    return pa.table(columns)


def build_shingle_sets(
    docs: DataFrame, length: int, percent: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and the shingles ``shared`` with any other document.

    A shingle is the 64-bit hash of ``length`` consecutive ASCII-lowercased words, or of the whole
    text if it is shorter. ``shared`` is sorted in one global order, rarest first, and ``spread``
    holds the floored log2 document frequency of each entry. Both are empty for a document that
    shares less than ``percent`` of its set, since it cannot reach that similarity with any other.
    """
    shards_with_counts = ShardedDataset.of(
        select_id_and_text(deduplicate_by_id(docs)), shard_bytes
    ).consult(
        ShardExchange(
            partial(_emit_shingle_counts, length), (4, 4), _log_document_frequency, (1,)
        )
    )
    return shards_with_counts.apply(
        partial(_build_ordered_sets, length, percent), _SHINGLE_SETS_SCHEMA
    )
