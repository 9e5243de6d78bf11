"""Bitsets of small integers, stored as arrays of 64-bit words.

A bitset tracks which positions occur in a group using a fixed-size aggregation buffer, so it
supports partial aggregation before the shuffle and can be kept as streaming state.
"""

from tauline.functions.sql import array_of

_WORD_BITS = 64


def bitset_agg(position: str, size: int, where: str = "true") -> str:
    """Aggregate positions in ``0 .. size - 1`` into a bitset, over the rows that satisfy ``where``."""
    return array_of(
        f"bit_or(if({where} AND {position} BETWEEN {start} AND {min(start + _WORD_BITS, size) - 1},"
        f" shiftleft(1L, int({position} - {start})), 0L))"
        for start in range(0, size, _WORD_BITS)
    )


def bitset_count(bitset: str, size: int) -> str:
    """Count the set bits."""
    return f"({' + '.join(f'bit_count({bitset}[{start // _WORD_BITS}])' for start in range(0, size, _WORD_BITS))})"


def first_unset_bit(bitset: str, size: int) -> str:
    """Return the position of the lowest unset bit, or null if all bits are set."""
    is_unset = f"bit_get({bitset}[int(p DIV {_WORD_BITS})], p % {_WORD_BITS}) = 0"
    return f"get(filter(sequence(0, {size - 1}), p -> {is_unset}), 0)"
