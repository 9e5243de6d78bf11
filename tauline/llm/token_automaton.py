"""Byte-pair merges compiled into a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The arcs are labelled with tokens, and the automaton accepts exactly the token sequences that the
merges produce. It starts as one state that accepts any bytes, and each merge ``u + v`` adds a gadget:

* every path ``u``, ``v`` gets a shortcut labelled ``uv``;
* the arcs labelled ``u`` are redirected to a new copy of their target state, which has no arc ``v``.

Each word matches exactly one path. Encoding searches the tables for that path, and decoding
concatenates the labels of its arcs. No merge is applied at run time.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tauline.llm.words import sizes_to_offsets

Merge = tuple[int, int, int]
_START, _NO_TOKEN = 0, -1


def _assign_token_columns(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's transition table column, and the number of columns each gadget's state excludes.

    A state without an arc ``v`` never gets the shortcuts that later merges build from ``v``. Those
    tokens are numbered directly after ``v``, so each gadget's gap is one contiguous range.
    """
    subtree_sizes = [1] * n_tokens
    offsets = {}
    gap_widths = []
    for left, right, merged in reversed(merges):
        offsets[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        gap_widths.append(subtree_sizes[right])
    column = sizes_to_offsets(
        [0 if token in offsets else size for token, size in enumerate(subtree_sizes)]
    )[:-1].tolist()
    for left, _, merged in merges:
        column[merged] = column[left] + offsets[merged]
    return column, gap_widths[::-1]


class Trie(NamedTuple):
    """A bitmap trie of the token labels: one bit per (node, byte) edge, with nodes numbered by the rank of their bit."""

    edges: np.ndarray
    edges_before: np.ndarray
    longest_label: np.ndarray
    shorter_label: np.ndarray

    @classmethod
    def of(cls, tokens: dict[bytes, int], n_tokens: int) -> Trie:
        prefixes = {
            label[:length] for label in tokens for length in range(len(label) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        longest = np.full(len(nodes), _NO_TOKEN, np.int32)
        shorter = np.full(n_tokens, _NO_TOKEN, np.int32)
        edges = np.zeros(len(nodes) * 4, dtype=np.uint64)
        for prefix, node in list(nodes.items())[1:]:
            parent = nodes[prefix[:-1]]
            edges[parent * 4 + prefix[-1] // 64] |= np.uint64(1 << prefix[-1] % 64)
            longest[node] = tokens.get(prefix, longest[parent])
            if prefix in tokens:
                shorter[tokens[prefix]] = longest[parent]
        return cls(
            edges,
            sizes_to_offsets(np.bitwise_count(edges)).astype(np.int32),
            longest,
            shorter,
        )

    def longest_labels(self, data: np.ndarray, max_lengths: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte position, limited by that position's ``max_lengths`` entry."""
        nodes = np.zeros(len(data), dtype=np.int32)
        active = np.arange(len(data))
        depth = 0
        while len(active):
            byte = data[active + depth]
            bitmap_idx = nodes[active] * 4 + (byte >> 6)
            bits_up_to_byte = self.edges[bitmap_idx] << (63 - (byte & 63))
            matched = np.flatnonzero(bits_up_to_byte.view(np.int64) < 0)
            active, depth = active[matched], depth + 1
            nodes[active] = self.edges_before[bitmap_idx[matched]] + np.bitwise_count(
                bits_up_to_byte[matched]
            )
            active = active[max_lengths[active] > depth]
        return self.longest_label[nodes]


class TokenAutomaton(NamedTuple):
    """The transition table, stored as plain arrays.

    All arcs of a token lead to its ``target`` state. The state-by-``column`` table is nearly full,
    so only the sorted endpoints of its ``gaps`` (ranges of missing arcs) are stored.
    """

    target: np.ndarray
    column: np.ndarray
    gaps: np.ndarray
    label_bytes: np.ndarray
    label_bounds: np.ndarray
    trie: Trie

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], alphabet: Sequence[int], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the automaton for ``merges``, given in order as ids ``(left, right, merged)``.

        ``labels`` holds the bytes of each id and ``alphabet`` the ids of the single bytes. Each
        merge must create a new token from earlier ones, which holds for any trained merge list.
        """
        known_tokens = set(alphabet)
        for left, right, merged in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    f"The merge into {labels[merged]!r} repeats a token or uses one that comes later"
                )
            known_tokens.add(merged)

        column, gap_widths = _assign_token_columns(len(labels), merges)
        target = [_START] * len(labels)
        gaps = [array("I")]
        reachable = set(alphabet)
        for (left, right, merged), width in zip(merges, gap_widths, strict=True):
            source_gaps, low, high = (
                gaps[target[left]],
                column[right],
                column[right] + width,
            )
            if (
                left in reachable
                and right in reachable
                and bisect_right(source_gaps, low) % 2 == 0
            ):
                reachable.add(merged)
            low_idx, high_idx = bisect_left(source_gaps, low), bisect_right(
                source_gaps, high
            )
            endpoints = [
                endpoint
                for endpoint, idx in ((low, low_idx), (high, high_idx))
                if idx % 2 == 0
            ]
            target[merged], target[left] = target[right], len(gaps)
            gaps.append(
                source_gaps[:low_idx] + array("I", endpoints) + source_gaps[high_idx:]
            )

        cell_dtype = np.min_scalar_type(len(gaps) * (len(labels) + 1))
        gap_table = np.repeat(
            np.arange(len(gaps), dtype=cell_dtype) * (len(labels) + 1),
            [len(row) for row in gaps],
        )
        gap_table += np.frombuffer(b"".join(gaps), np.uint32).astype(
            cell_dtype, copy=False
        )
        trie = Trie.of({labels[token]: token for token in reachable}, len(labels))
        label_arrays = np.frombuffer(b"".join(labels), np.uint8), sizes_to_offsets(
            [len(label) for label in labels]
        )
        return cls(
            np.array(target, dtype=cell_dtype),
            np.array(column, dtype=cell_dtype),
            gap_table,
            *label_arrays,
            trie,
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for the corresponding token."""
        cells = states * (len(self.column) + 1) + self.column[tokens]
        return np.searchsorted(self.gaps, cells, side="right") % 2 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words ``data[offsets[i]:offsets[i + 1]]``, returning the tokens and per-word token offsets.

        All words advance in lockstep. Each greedily takes the longest matching arc and backtracks at a dead end.
        Only one path leads to each byte, so no position is entered twice and the running time is linear.
        """
        lengths = np.diff(self.label_bounds)
        positions = np.arange(len(data))
        candidates = self.trie.longest_labels(
            data, np.repeat(offsets[1:], np.diff(offsets)) - positions
        )
        # Split words at byte boundaries that no token spans, since the segments can be encoded independently.
        end = (
            np.flatnonzero(
                np.maximum.accumulate(positions + lengths[candidates]) == positions + 1
            )
            + 1
        )
        cursor = np.append(0, end)[:-1]

        state = np.full(len(data), _START, dtype=self.target.dtype)
        backpointers = np.full(len(data), -1)
        backpointers[cursor] = cursor
        while len(cursor):
            token = candidates[cursor]
            is_dead_end = token == _NO_TOKEN
            can_advance = ~is_dead_end & self.has_arc(state[cursor], token)
            next_cursor = np.where(
                can_advance,
                cursor + lengths[token],
                np.where(is_dead_end, backpointers[cursor], cursor),
            )
            retry_positions = next_cursor[~can_advance]
            candidates[retry_positions] = self.trie.shorter_label[
                candidates[retry_positions]
            ]
            unfinished = next_cursor < end
            advancing = np.flatnonzero(can_advance & unfinished)
            state[next_cursor[advancing]], backpointers[next_cursor[advancing]] = (
                self.target[token[advancing]],
                cursor[advancing],
            )
            cursor = next_cursor[unfinished]
            end = end[unfinished]

        on_path = (backpointers >= 0) & (candidates != _NO_TOKEN)
        return candidates[on_path], sizes_to_offsets(on_path)[offsets]
