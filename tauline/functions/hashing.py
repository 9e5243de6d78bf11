"""Deterministic pseudo-random values derived from a seed and a key.

Unlike ``rand()``, a keyed hash gives a row the same value regardless of partitioning, row
order or task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

_HOLDOUT_DIGITS = 4
_DRAW_DIGITS = 15
_UNIFORM_RANGE = 1 << 32
# Above this count, the Poisson(1) tail probability is below the resolution of a 32-bit uniform draw.
_LARGEST_POISSON_COUNT = 12


def _seeded_md5(seed: int, *keys: str) -> str:
    return f"md5(concat_ws(':', {seed}, {', '.join(keys)}))"


def in_holdout(key: str, fraction: float, seed: int) -> str:
    """Return true for about ``fraction`` of all keys: those with the lowest MD5 of ``<seed>:<key>``."""
    if not 0 <= fraction < 1:
        raise ValueError(
            f"The held-out share must be at least 0 and below 1, not {fraction}"
        )
    return f"({_seeded_md5(seed, key)} < '{int(fraction * 16**_HOLDOUT_DIGITS):0{_HOLDOUT_DIGITS}x}')"


def uniform_index(size: int, seed: int, *keys: str) -> str:
    """Draw a uniform integer from ``0 .. size - 1``, reproducible on any system with MD5."""
    # The value is never null, but without coalesce a join on it rehashes each row for the null check.
    return f"coalesce(bigint(conv(substr({_seeded_md5(seed, *keys)}, 1, {_DRAW_DIGITS}), 16, 10)) % {size}, 0)"


def uniform_bits(seed: int, *keys: str) -> str:
    """Draw a uniform 32-bit integer, for use as the input to :func:`poisson_count`."""
    return f"pmod(xxhash64({seed}, {', '.join(keys)}), {_UNIFORM_RANGE})"


def poisson_count(bits: str) -> str:
    """Convert :func:`uniform_bits` to a Poisson draw with mean 1 by inverse transform sampling."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_LARGEST_POISSON_COUNT)
    )
    when_clauses = (
        f"WHEN {bits} < {int(cdf * _UNIFORM_RANGE)} THEN {count}"
        for count, cdf in enumerate(accumulate(probabilities))
    )
    return f"CASE {' '.join(when_clauses)} ELSE {_LARGEST_POISSON_COUNT} END"
