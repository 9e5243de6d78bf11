"""Utilities for limiting the memory footprint of long-lived Python processes."""

from __future__ import annotations

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory that the Arrow and system (NumPy) allocators retain after large allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
