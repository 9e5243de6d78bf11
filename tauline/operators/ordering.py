"""Row numbers and running aggregates that scale to any number of rows per key.

A window function processes all rows of a key in a single task. These operators instead
range-partition the rows into partitions of similar size, process each independently, and
then combine its results with the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, broadcast, desc

from tauline.functions.sql import with_sql_columns, create_local_df, to_aliased_columns
from tauline.operators.skew import HotKeys
from tauline.storage.scratch import checkpoint

# monotonically_increasing_id stores the row counter in this many low bits and the partition ID above them.
_COUNTER_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    size: int


def number_rows(frame: DataFrame, order: Sequence[str], name: str) -> NumberedRows:
    """Add column ``name`` with consecutive, zero-based row numbers sorted by ``order``.

    The result is sorted within and across partitions. Tied rows get adjacent numbers. The input
    partition ID is the tiebreaker, so even a heavily repeated value is spread over many partitions.
    """
    order = [*order, "_origin"]
    partitioned = (
        with_sql_columns(frame, _origin="spark_partition_id()")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    partitioned = checkpoint(
        with_sql_columns(
            partitioned.drop("_origin"), _serial="monotonically_increasing_id()"
        )
    )
    partitioned = with_sql_columns(
        partitioned, _range=f"shiftright(_serial, {_COUNTER_BITS})"
    )

    sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offset_rows = zip(sizes, accumulate(sizes.values(), initial=0), strict=False)
    offsets = broadcast(
        create_local_df(frame.sparkSession, "_range bigint, _start bigint", offset_rows)
    )
    row_number = f"_start + _serial % {1 << _COUNTER_BITS} AS {name}"
    return NumberedRows(
        partitioned.join(offsets, "_range").selectExpr(row_number, *frame.columns),
        sum(sizes.values()),
    )


class PrecedingAggregate(NamedTuple):
    """A running aggregate that excludes the current row. With no preceding rows, sum is 0 and min/max are null."""

    function: Literal["sum", "min", "max"]
    expression: str

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Return this aggregate as a SQL window expression."""
        window_expr = (
            f"{self.function}({self.expression}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def combine(self, left: str, right: str) -> str:
        """Return a SQL expression that merges two partial aggregates."""
        template = {
            "sum": "{} + {}",
            "min": "least({}, {})",
            "max": "greatest({}, {})",
        }[self.function]
        return template.format(left, right)


Scan = Callable[
    [DataFrame, Sequence[str], Sequence[str], Mapping[str, PrecedingAggregate]],
    DataFrame,
]


def scan_in_windows(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, PrecedingAggregate],
) -> DataFrame:
    """Add running ``aggregates`` using window functions. Each key's rows must fit in a single task.

    ``order`` holds column names, optionally followed by ``DESC``, and must be unique within a key.
    """
    return with_sql_columns(
        frame, **{name: agg.over(keys, order) for name, agg in aggregates.items()}
    )


def _parse_sort_term(term: str) -> Column:
    name = term.removesuffix(" DESC")
    return asc(name) if name == term else desc(name)


def scan_in_ranges(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, PrecedingAggregate],
) -> DataFrame:
    """Add running ``aggregates`` like :func:`scan_in_windows`, using range partitioning.

    A key may have any number of rows, but the number of keys must be bounded (e.g. models or hot keys).
    """
    partitioned = frame.repartitionByRange(*keys, *map(_parse_sort_term, order))
    partitioned = checkpoint(
        with_sql_columns(partitioned, _range="spark_partition_id()")
    )
    range_keys = ["_range", *keys]

    totals = partitioned.groupBy(*range_keys).agg(
        *to_aliased_columns(
            **{
                f"_carry_{name}": f"{agg.function}({agg.expression})"
                for name, agg in aggregates.items()
            }
        )
    )
    carry_aggs = {
        f"_carry_{name}": PrecedingAggregate(agg.function, f"_carry_{name}")
        for name, agg in aggregates.items()
    }
    preceding_totals = scan_in_windows(totals, keys, ["_range"], carry_aggs)

    n_partitions = max(
        partitioned.rdd.getNumPartitions(),
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned_by_id = partitioned.repartitionById(n_partitions, "_range")
    scanned = scan_in_windows(partitioned_by_id, range_keys, order, aggregates)
    combined = {
        name: agg.combine(f"_carry_{name}", name) for name, agg in aggregates.items()
    }
    return scanned.join(broadcast(preceding_totals), range_keys).select(
        *frame.columns, *to_aliased_columns(**combined)
    )


def scan_with_skew_handling(
    frame: DataFrame,
    hot_keys: HotKeys | None,
    compute: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Run ``compute`` with :func:`scan_in_ranges` on ``hot_keys`` and :func:`scan_in_windows` on the rest."""
    if hot_keys is None:
        return compute(frame, scan_in_windows)
    regular_rows, hot_rows = hot_keys.split(frame)
    return compute(regular_rows, scan_in_windows).unionByName(
        compute(hot_rows, scan_in_ranges)
    )
