"""Deduplicate passages using recompression (Jeż, 2015).

Each level is one Spark job over all shards. It replaces every run of one symbol, and every pair of a
"left" and a "right" symbol, with a new symbol that has a global id. Identical passages therefore get
the same parse except near their ends, and each symbol tracks the context words that determine it.

A duplicated window of words must have the same interior symbols in both locations, at every level.
Any window with an interior symbol that is unique in the corpus is therefore pruned, and the next
level processes only the remaining candidates. Candidates that survive the last level are compared
by a 128-bit digest, which also identifies the first occurrence of each window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tauline.llm.corpus import select_id_and_text, deduplicate_by_id, store
from tauline.llm.shards import (
    MESSAGE_SCHEMA,
    SHARD_BYTES,
    Columns,
    DistinctRows,
    ShardExchange,
    ShardedDataset,
    build_messages,
    serialize_columns,
    unpack,
)
from tauline.llm.words import (
    WordSpans,
    sizes_to_offsets,
    extend_hashes,
    mix,
    positions_within_groups,
    run_start_mask,
)

_SPAN_TYPE = "struct<start: bigint, end: bigint>"
_RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, removed array<{_SPAN_TYPE}>, text string"
# Number of hash bits in a word's symbol id. Collisions only send more candidate windows to the digest comparison.
_WORD_BITS = 32
_UNIQUE = 0
# Serialized state between levels: symbols go in numbered chunks, and per-window flags in chunks with negative numbers.
_SYMBOL_WIDTHS = (8, 4, 2, 2, 2)
_FLAG_WIDTHS = (1,)
_PART_ROWS = 1 << 13
_MAX_WINDOW = 0xFFFF


class Symbols(NamedTuple):
    """Symbols in text order. Each has an id (``name``) and covers words ``start`` to ``end`` of its shard.

    Words ``low`` to ``high`` are its context: any text containing them has this symbol at the same relative position.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at(self, mask: np.ndarray) -> Symbols:
        indices = np.flatnonzero(mask)
        return Symbols(*(column[indices] for column in self))

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the symbols that have an adjacent predecessor and an adjacent successor."""
        is_adjacent = np.zeros(len(self.name) + 1, dtype=bool)
        is_adjacent[1:-1] = self.end[:-1] == self.start[1:]
        return is_adjacent[:-1], is_adjacent[1:]


def _range_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any ``[start, stop)`` range."""
    depth = np.bincount(starts, minlength=size + 1)
    np.subtract.at(depth, stops, 1)
    return np.cumsum(depth, out=depth)[:-1] > 0


@dataclass(frozen=True)
class ShardParseState:
    """A shard's state at one level: a mask of candidate windows, indexed by first word, and their interior symbols."""

    window: int
    open_windows: np.ndarray
    symbols: Symbols

    @classmethod
    def of_texts(cls, window: int, rows: pa.Table) -> ShardParseState:
        words = WordSpans.split(rows.sort_by("doc_id")["text"])
        pos = np.arange(len(words.starts), dtype=np.int32)
        fits_in_doc = pos <= np.repeat(
            words.bounds[1:].astype(np.int32) - window, words.counts
        )
        return cls(
            window,
            fits_in_doc,
            Symbols(words.hashes() >> (64 - _WORD_BITS), pos, pos + 1, pos, pos + 1),
        )

    @classmethod
    def of_stored(cls, window: int, rows: pa.Table) -> ShardParseState:
        rows = rows.sort_by("bucket")
        is_flag_chunk = pc.less(rows["bucket"], 0)
        (flags,) = unpack(rows["payload"].filter(is_flag_chunk), _FLAG_WIDTHS)
        symbol_ids, *extents = unpack(
            rows["payload"].filter(pc.invert(is_flag_chunk)), _SYMBOL_WIDTHS
        )
        gap, length, before, after = (column.astype(np.int32) for column in extents)
        end = np.cumsum(gap + length, dtype=np.int32)
        return cls(
            window,
            flags > 0,
            Symbols(symbol_ids, end - length, end, end - length - before, end + after),
        )

    def stored(self, shard: int) -> pa.Table:
        def to_chunks(columns: Columns, widths: tuple[int, ...]) -> pa.Array:
            return serialize_columns(
                columns,
                widths,
                np.append(np.arange(0, len(columns[0]), _PART_ROWS), len(columns[0])),
            )

        ids, start, end, low, high = self.symbols
        flags = to_chunks([self.open_windows], _FLAG_WIDTHS)
        symbols = to_chunks(
            (ids, start - np.append(0, end)[:-1], end - start, start - low, high - end),
            _SYMBOL_WIDTHS,
        )
        return build_messages(
            shard,
            np.arange(-len(flags), len(symbols)),
            pa.concat_arrays([flags, symbols]),
        )

    def _windows_around(self, symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each symbol, the range of windows that fully contain its context."""
        return np.clip(symbols.high - self.window, 0, symbols.low + 1), symbols.low + 1

    def _is_interior(self, symbols: Symbols) -> np.ndarray:
        starts, stops = self._windows_around(symbols)
        cumulative_candidates = sizes_to_offsets(self.open_windows)
        return cumulative_candidates[stops] > cumulative_candidates[starts]

    def _runs(self) -> tuple[Symbols, np.ndarray]:
        """Return the maximal runs and their lengths. A run is only known to be maximal if it has both neighbours."""
        ids, start, end, low, high = self.symbols
        has_prev, has_next = self.symbols.neighbours()
        first = np.flatnonzero(run_start_mask(ids) | ~has_prev)
        last = np.append(first, len(ids))[1:] - 1
        is_enclosed = has_prev[first] & has_next[last]
        first = first[is_enclosed]
        last = last[is_enclosed]
        return (
            Symbols(
                ids[first], start[first], end[last], low[first - 1], high[last + 1]
            ),
            last - first + 1,
        )

    def compressed(self, level: int) -> tuple[Symbols, np.ndarray, Columns]:
        """Return the next level's symbols, a mask of the new ones, and the production rule for each new one.

        A rule is ``(symbol, run length, second symbol, run length)``. The last two are zero for an unpaired run.
        """
        runs, run_lengths = self._runs()
        has_prev, has_next = runs.neighbours()
        level_salt = mix(np.array([level])) | 1
        is_left = (
            extend_hashes(run_lengths.view(np.uint64), runs.name) * level_salt
        ).view(np.int64) < 0
        starts_pair = has_next & is_left & ~np.roll(is_left, -1)
        first = np.flatnonzero(
            is_left & has_next | ~is_left & has_prev & ~np.roll(starts_pair, 1)
        )
        is_pair = starts_pair[first]
        needs_lookahead = is_left[first]
        last = first + is_pair
        low = runs.low[first - ~needs_lookahead]
        high = runs.high[first + needs_lookahead]
        symbols = Symbols(
            runs.name[first], runs.start[first], runs.end[last], low, high
        )

        is_interior = self._is_interior(symbols)
        is_new = is_pair | (run_lengths > 1)[first]
        new_indices = np.flatnonzero(is_interior & is_new)
        first = first[new_indices]
        last = last[new_indices]
        is_pair = is_pair[new_indices]
        rule_columns = (
            runs.name[first],
            run_lengths[first],
            runs.name[last] * is_pair,
            run_lengths[last] * is_pair,
        )
        return symbols.at(is_interior), is_new[is_interior], rule_columns

    def without_windows_around(
        self, symbols: Symbols, is_unique: np.ndarray
    ) -> ShardParseState:
        """Return the state for ``symbols`` after pruning every window that has a unique interior symbol."""
        is_pruned = _range_coverage_mask(
            *self._windows_around(symbols.at(is_unique)), len(self.open_windows)
        )
        pruned_state = replace(self, open_windows=self.open_windows & ~is_pruned)
        return replace(
            pruned_state, symbols=symbols.at(pruned_state._is_interior(symbols))
        )


def _recompress_level(
    shards: ShardedDataset,
    load_state: Callable[[pa.Table], ShardParseState],
    level: int,
) -> ShardedDataset:
    """Run one level: assign global ids to the new symbols of all shards and store the remaining candidates."""
    n_buckets = shards.count

    def emit_rules(rows: pa.Table) -> tuple[np.ndarray, Columns]:
        _, _, rule_columns = load_state(rows).compressed(level)
        rules = DistinctRows.of(*rule_columns)
        return rules.hashes, (
            np.minimum(rules.sums(), 2),
            *(column[rules.sample] for column in rule_columns),
        )

    def assign_symbol_ids(
        bucket: int, counts: np.ndarray, *rule_columns: np.ndarray
    ) -> Columns:
        rules = DistinctRows.of(*rule_columns)
        is_repeated = rules.sums(counts) > 1
        symbol_ids = (level << 56) + np.cumsum(is_repeated) * n_buckets + bucket
        return [np.where(is_repeated, symbol_ids, _UNIQUE)[rules.inverse]]

    def apply_symbol_ids(rows: pa.Table, response: Columns) -> pa.Table:
        state = load_state(rows)
        symbols, is_new, rule_columns = state.compressed(level)
        symbols.name[is_new] = response[0][DistinctRows.of(*rule_columns).inverse]
        pruned_state = state.without_windows_around(
            symbols, is_new & (symbols.name == _UNIQUE)
        )
        return pruned_state.stored(rows["shard"][0].as_py())

    id_width = _WORD_BITS // 8 if level == 1 else 8
    shards_with_ids = shards.consult(
        ShardExchange(
            emit_rules, (1, id_width, 2, id_width, 2), assign_symbol_ids, (8,)
        )
    )
    return ShardedDataset(
        store(shards_with_ids.apply(apply_symbol_ids, MESSAGE_SCHEMA)), n_buckets
    )


def _compute_window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash the window starting at each word by repeatedly doubling the hashed span, up to ``window`` words."""
    length = 1
    while step := min(length, window - length):
        hashes = mix(extend_hashes(hashes[:-step], hashes[step:]))
        length = length + step
    return hashes


class _CandidateWindows(NamedTuple):
    """A shard's texts, its candidate window ``starts``, and the digest and first start of each distinct window."""

    ids: np.ndarray
    words: WordSpans
    starts: np.ndarray
    windows: DistinctRows
    digest: Columns
    first_start: np.ndarray

    @classmethod
    def read(cls, window: int, rows: pa.Table, flags: Columns) -> _CandidateWindows:
        rows = rows.sort_by("doc_id")
        words = WordSpans.split(rows["text"])
        starts = np.flatnonzero(flags[0])
        strides = np.minimum(np.diff(starts, append=len(words.starts)), window)
        hashes = words.hashes(
            np.repeat(starts, strides) + positions_within_groups(strides)
        )
        halves = [
            _compute_window_hashes(h, window)[sizes_to_offsets(strides)[:-1]]
            for h in (hashes, mix(hashes))
        ]
        windows = DistinctRows.of_hashes(halves[0], *halves)
        digest = [half[windows.sample] for half in halves]
        return cls(
            rows["doc_id"].to_numpy(),
            words,
            starts,
            windows,
            digest,
            windows.minima(starts),
        )


def _emit_window_digests(
    window: int, rows: pa.Table, flags: Columns
) -> tuple[np.ndarray, Columns]:
    candidates = _CandidateWindows.read(window, rows, flags)
    return candidates.windows.hashes, (
        candidates.ids[candidates.words.owners[candidates.first_start]],
        *candidates.digest,
    )


def _flag_duplicate_windows(
    _bucket: int, ids: np.ndarray, *digest: np.ndarray
) -> Columns:
    windows = DistinctRows.of_hashes(digest[0], *digest)
    ids = ids.view(np.int64)
    return [windows.minima(ids)[windows.inverse] < ids]


def _remove_duplicate_spans(
    window: int, rows: pa.Table, flags: Columns, elsewhere: Columns
) -> pa.Table:
    ids, words, starts, windows, _, first_start = _CandidateWindows.read(
        window, rows, flags
    )
    dup_starts = starts[
        (elsewhere[0][windows.inverse] > 0) | (first_start[windows.inverse] < starts)
    ]
    is_removed = _range_coverage_mask(
        dup_starts, dup_starts + window, len(words.starts)
    )
    doc_indices = words.owners

    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_removed, doc_indices)), len(is_removed)
    )
    start, end = (
        offsets[is_removed[run_offsets[:-1]]]
        for offsets in (run_offsets[:-1], run_offsets[1:])
    )
    doc_start = words.bounds[doc_indices[start]]
    spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start], ["start", "end"]
    )
    columns = {
        "doc_id": ids,
        "n_words": words.counts,
        "n_removed": np.diff(sizes_to_offsets(is_removed)[words.bounds]),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(start, words.bounds), spans
        ),
        "text": words.joined(~is_removed),
    }
    return pa.table(columns)


def remove_duplicate_passages(
    docs: DataFrame, window: int = 20, levels: int = 3, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower offset in the same document.
    Windows are matched against the original input, without normalizing words. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` word index ranges, and ``text``, the remaining words
    joined by single spaces. The result does not depend on ``levels``; three levels exhaust the
    interior symbols of a 20-word window.

    Null and empty texts, and those shorter than ``window``, lose no words. Long texts are not
    truncated. Among identical texts, the one with the smallest id keeps its words. Rows are
    deduplicated by id, null ids are dropped, other columns are ignored, and empty input yields
    empty output.
    """
    if not 1 <= window <= _MAX_WINDOW or not 1 <= levels < 128:
        raise ValueError(
            f"window must be 1 to {_MAX_WINDOW} and levels 1 to 127, not {window} and {levels}"
        )
    corpus = ShardedDataset.of(select_id_and_text(deduplicate_by_id(docs)), shard_bytes)
    parsed = _recompress_level(corpus, partial(ShardParseState.of_texts, window), 1)
    for level in range(2, levels + 1):
        parsed = _recompress_level(
            parsed, partial(ShardParseState.of_stored, window), level
        )
    return (
        corpus.receiving(parsed.rows.filter("bucket < 0"), _FLAG_WIDTHS)
        .consult(
            ShardExchange(
                partial(_emit_window_digests, window),
                (8, 8, 8),
                _flag_duplicate_windows,
                (1,),
            )
        )
        .apply(partial(_remove_duplicate_spans, window), _RESULT_SCHEMA)
    )
