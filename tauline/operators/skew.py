"""Data skew handling: hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from tauline.storage.scratch import checkpoint

HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000
BROADCAST_BYTES = 16 << 20
HOT_MATCH_BYTES = 64 << 20
# Expected sample size for a key at the hot key threshold: enough to estimate its row count within about 10%.
_DETECTION_ROWS = 200
# File-backed tables above this size are not scanned just to check whether a filter makes them small enough.
_MEASURED_FILE_BYTES = 1 << 30


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, capped at ``MAX_HOT_KEYS`` so they are safe to broadcast.

    They are only used to choose between two equivalent plans. A false negative or false positive
    affects performance but never the result.
    """

    keys: DataFrame

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Sample ``df`` to find keys with about ``HOT_KEY_ROWS`` rows or more; return ``None`` if there are none."""
        fraction = min(1.0, _DETECTION_ROWS / HOT_KEY_ROWS)
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        top_keys = (
            counts.filter(f"count >= {HOT_KEY_ROWS * fraction}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        arrow_table = top_keys.drop("count").toArrow()
        return (
            cls(df.sparkSession.createDataFrame(arrow_table))
            if arrow_table.num_rows
            else None
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys, without a shuffle."""
        hot_keys = broadcast(self.keys)
        return df.join(hot_keys, hot_keys.columns, "left_anti"), df.join(
            hot_keys, hot_keys.columns, "left_semi"
        )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a materialized table to the default parallelism if it has under half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def _byte_size_sql(column: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    match kind:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({column}), 0)"
        case ArrayType(elementType=NumericType()):
            return f"8L + 8L * coalesce(array_size({column}), 0)"
        case AtomicType():
            return "8L"
    return _byte_size_sql(f"to_json({column})", StringType())


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _MEASURED_FILE_BYTES
        and df.inputFiles()
    ):
        return False
    row_size_expr = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return (df.selectExpr(f"sum({row_size_expr})").first()[0] or 0) <= max_bytes


def can_broadcast(df: DataFrame) -> bool:
    """Check a materialized table's uncompressed size against ``BROADCAST_BYTES`` and the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _fits_size_limit(df, min(BROADCAST_BYTES, threshold))


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has one or a few rows per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise non-hot keys use a
    shuffle join, while rows with hot keys use a broadcast join against only their matching lookup rows.
    If even those are too large, adaptive query execution splits the skewed partitions of the shuffle join.
    Both inputs are read more than once, so they should be materialized.
    """
    keys = list(keys)
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    # Without the hint, Spark might still broadcast the table based on its compressed size.
    sort_merge_df = lookup_df.hint("merge")
    hot_keys = HotKeys.find(rows, keys)
    if hot_keys is None or not _fits_size_limit(
        hot_matches := checkpoint(hot_keys.split(lookup_df)[1]), HOT_MATCH_BYTES
    ):
        return rows.join(sort_merge_df, keys, how)
    non_hot_rows, hot_rows = hot_keys.split(rows)
    return non_hot_rows.join(sort_merge_df, keys, how).unionByName(
        hot_rows.join(broadcast(hot_matches), keys, how)
    )
