"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))
# Many passes over this many values stay in a core's cache.
_CACHED_VALUES = 1 << 14
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

Texts = pa.Array | pa.ChunkedArray


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    for start in range(0, len(mixed), _CACHED_VALUES):
        block = mixed[start : start + _CACHED_VALUES]
        for shift, multiplier in _MIX_STEPS:
            block ^= block >> shift
            block *= multiplier
        block ^= block >> 31
    return mixed


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element, itself given as a hash."""
    return hashes * _GOLDEN_RATIO_64 + following


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, and where the last ends."""
    bounds = np.zeros(len(sizes) + 1, dtype=np.int64)
    bounds[1:] = sizes
    return np.cumsum(bounds, out=bounds)


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, its place in its group."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them."""
    heads = np.zeros(len(columns[0]), dtype=bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def to_bytes_and_offsets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings laid end to end, and the bounds of each."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`raw_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, dtype=np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def split_batch_by_bytes(
    batch: pa.RecordBatch, size: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``size`` bytes of ``text``, which bounds the arrays made from each."""
    starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
    cuts = [*np.flatnonzero(run_start_mask(starts // size)), len(batch)]
    return (
        batch.slice(start, end - start)
        for start, end in zip(cuts, cuts[1:], strict=False)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_space_or_punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII but neither letters nor digits."""
    return (data < 0x80) & ((data | 0x20) - ord("a") >= 26) & (data - ord("0") >= 10)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]`` to ``bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Texts, separates=is_space) -> WordSpans:
        """Split non-null texts at the bytes that ``separates`` marks, which must include the space."""
        data, text_bounds = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        edges = np.flatnonzero(np.diff(separates(data), prepend=True))
        starts, ends = edges[0::2].copy(), edges[1::2]
        return cls(
            np.append(data, np.zeros(8, dtype=np.uint8)),
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each start, as one integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A 64-bit hash of each word, or of the ``chosen`` ones."""
        starts = self.starts[chosen]
        ends = self.ends[chosen]
        blocks = (
            np.s_[first : first + _CACHED_VALUES]
            for first in range(0, len(starts) + 1, _CACHED_VALUES)
        )
        return np.concatenate(
            [
                self._hashes(starts[block], ends[block] - starts[block])
                for block in blocks
            ]
        )

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The sum over a word's eight-byte parts, each scrambled together with its distance from the end."""

        def parts(first: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix(
                extend_hashes(
                    remaining.view(np.uint64), self.bytes_at(first, remaining)
                )
            )

        hashes = parts(starts, lengths)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (positions_within_groups(further) + 1)
        hashes[long] += np.add.reduceat(
            parts(starts[word] + skipped, lengths[word] - skipped),
            sizes_to_offsets(further)[:-1],
        )
        return hashes

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's ``kept`` words, joined by single spaces."""
        edges = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        words = to_binary_array(self.data, edges).take(2 * np.flatnonzero(kept))
        by_text = pa.LargeListArray.from_arrays(
            sizes_to_offsets(kept)[self.bounds], words
        )
        return pc.binary_join(by_text, b" ").view(pa.string())
