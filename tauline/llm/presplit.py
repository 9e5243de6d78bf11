"""Pre-tokenize texts into the words that a byte-level tokenizer encodes independently.

A word is an English contraction suffix; a run of letters, digits or other symbols with an optional
leading space; or a run of whitespace. Splitting is vectorized over whole arrays of characters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tauline.llm.words import Texts, to_binary_array, to_bytes_and_offsets

# Contraction suffixes (the part after the apostrophe) that are split off as separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = slice(0xD800, 0xE000)
_SEPARATOR_CONTROLS = slice(0x1C, 0x20)


def _utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the total length."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[_SURROGATES] = code_points[_SEPARATOR_CONTROLS] = ord("?")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, _utf8_char_offsets(data)).view(pa.string())
    class_table = np.full(len(code_points), _SIGN, dtype=np.uint8)
    for class_id, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        class_table[np.asarray(predicate(characters))] = class_id
    return class_table


def _find_special_token_spans(
    content: bytes, text_offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the start and end byte offsets of the leftmost-longest special token matches within each text."""
    present_tokens = sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    text_ranges = (
        zip(text_offsets[:-1], text_offsets[1:], strict=True) if present_tokens else ()
    )
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(content, start, end)
    ]
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


def pretokenize(
    texts: Texts, class_table: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Split valid, non-null texts into words, returned with per-text offsets. A special token is a single word."""
    data, text_offsets = to_bytes_and_offsets(texts)
    content = data.tobytes()
    char_offsets = _utf8_char_offsets(data)
    code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
    char_class = class_table[code_points]
    n_chars = len(code_points)
    special_spans = np.searchsorted(
        char_offsets, _find_special_token_spans(content, text_offsets, special_tokens)
    )

    is_hard_boundary = np.zeros(n_chars + 1, dtype=bool)
    is_hard_boundary[np.searchsorted(char_offsets, text_offsets)] = is_hard_boundary[
        special_spans.ravel()
    ] = True
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:n_chars] |= char_class[1:] != char_class[:-1]

    last_space = np.flatnonzero(
        (char_class[:-1] == _SPACE)
        & (char_class[1:] != _SPACE)
        & ~is_hard_boundary[1:n_chars]
    )
    is_word_start[last_space] = True
    is_word_start[last_space + 1] = code_points[last_space] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:n_chars])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    word_offsets = char_offsets[is_word_start]
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )
