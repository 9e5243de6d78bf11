"""Fingerprinting of inputs and settings, so that checkpoints are only reused for the same computation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame


def fingerprint(df: DataFrame, *settings: object) -> str:
    """Return a short hash of the rows, in any order, and the ``repr`` of ``settings``. Rows must be distinct."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (null, x) from (x, null).
    hash_args = ", ".join(f"`{name}`, isnull(`{name}`)" for name in df.columns)
    count_and_checksum = tuple(
        df.selectExpr("count(*)", f"bit_xor(xxhash64({hash_args}))").first()
    )
    return hashlib.sha256(repr((count_and_checksum, settings)).encode()).hexdigest()[
        :20
    ]
