"""One-hot encoding of categorical columns and standard scaling of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, concat, expr, lit

from tauline.concurrency import run_concurrently
from tauline.functions.sql import (
    array_of,
    with_sql_columns,
    double,
    create_local_df,
    to_aliased_columns,
    string_array,
)
from tauline.operators.ordering import PrecedingAggregate, scan_with_skew_handling
from tauline.operators.reshape import by_dimension
from tauline.operators.skew import HotKeys, lookup
from tauline.storage.fingerprint import fingerprint
from tauline.storage.scratch import checkpoint, materialize

# Up to this many levels, a lookup in an array literal is faster than a join and gives the same result.
LISTED_LEVELS = 128
_STABLE_BITS = 22


@dataclass(frozen=True)
class Scale:
    """The mean and standard deviation used to standardize a numeric column."""

    mean: float
    deviation: float

    def standardize(self, value_expr: str) -> str:
        """Return a SQL expression for the z-score of ``value_expr``."""
        return f"(({value_expr} - {double(self.mean)}) / {double(self.deviation)})"

    def stabilized(self) -> Scale:
        """Return a copy rounded to drop the low-order bits, which depend on distributed summation order.

        Network training amplifies any difference in its inputs, so unrounded statistics would make
        runs irreproducible. The rounding error is below a millionth of a standard deviation.
        """
        # The 1/3 offset keeps common standard deviations, such as 1 or sqrt(2), away from a rounding boundary.
        step = math.ldexp(1.0, round(math.log2(self.deviation) - 1 / 3) - _STABLE_BITS)
        return Scale(
            round(self.mean / step) * step, round(self.deviation / step) * step
        )


def level_counts(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return ``dimension, level, position, n_rows`` for each non-null level, indexed in code point order."""
    levels = by_dimension(df, {name: name for name in categories})
    counts = checkpoint(
        levels.groupBy("dimension", "level").agg(*to_aliased_columns(n_rows="count(*)"))
    )
    indexed = scan_with_skew_handling(
        counts,
        HotKeys.find(counts, ["dimension"]),
        lambda subset, scan: scan(
            subset,
            ["dimension"],
            ["level"],
            {"position": PrecedingAggregate("sum", "1")},
        ),
    )
    return indexed.selectExpr(
        "dimension", "level", "int(position) AS position", "n_rows"
    )


@dataclass(frozen=True)
class CategoryLevels:
    """The levels of categorical columns of any cardinality, indexed in code point order.

    A small set of levels is held in memory in ``listed``. A larger set is materialized in the
    ``stored`` table, whose fingerprint ``digest`` is used for equality checks.
    """

    counts: dict[str, int]
    listed: dict[str, list[str]]
    digest: str = ""
    stored: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def fit(cls, df: DataFrame, categories: Sequence[str]) -> CategoryLevels:
        """Fit the levels on a materialized DataFrame."""
        if not categories:
            return cls({}, {})
        distinct_levels = (
            by_dimension(df, {name: name for name in categories})
            .select("dimension", "level")
            .distinct()
        )
        first_rows = distinct_levels.orderBy("level").limit(LISTED_LEVELS + 1).collect()
        if len(first_rows) <= LISTED_LEVELS:
            listed = {
                name: [level for dimension, level in first_rows if dimension == name]
                for name in categories
            }
            return cls({name: len(levels) for name, levels in listed.items()}, listed)
        stored = materialize(level_counts(df, categories).drop("n_rows"))
        counts = dict(stored.groupBy("dimension").count().collect())
        return cls(
            {name: counts.get(name, 0) for name in categories},
            {},
            fingerprint(stored),
            stored,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add a zero-based ``<category>_index`` column per category, null for a null or unseen level."""
        if self.stored is None:
            positions = {
                f"{name}_index": array_position(
                    string_array(levels), expr(f"string({name})")
                )
                for name, levels in self.listed.items()
            }
            return with_sql_columns(
                df.withColumns(positions),
                **{index: f"nullif(int({index}) - 1, -1)" for index in positions},
            )
        for name in self.counts:
            indexes = self.stored.filter(f"dimension = '{name}'").selectExpr(
                "level _level", f"position {name}_index"
            )
            df = with_sql_columns(df, _level=f"string({name})")
            df = (
                df.join(indexes, "_level", "left")
                if df.isStreaming
                else lookup(df, indexes, ["_level"])
            )
        return df.drop("_level")

    def feature_names(
        self,
        spark: SparkSession,
        separator: str,
        before: Sequence[str] = (),
        after: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``position, feature`` for ``before``, then each ``<category><separator><level>``, then ``after``."""
        *offsets, end_offset = accumulate(self.counts.values(), initial=len(before))
        listed_names = (
            f"{name}{separator}{level}"
            for name, levels in self.listed.items()
            for level in levels
        )
        local_rows = [
            *enumerate([*before, *listed_names]),
            *enumerate(after, end_offset),
        ]
        names = create_local_df(spark, "position int, feature string", local_rows)
        if self.stored is None:
            return names
        offset_cases = " ".join(
            f"WHEN '{name}' THEN {offset}"
            for name, offset in zip(self.counts, offsets, strict=True)
        )
        feature = concat("dimension", lit(separator), "level")
        return names.union(
            self.stored.select(
                expr(f"position + CASE dimension {offset_cases} END"), feature
            )
        )


def _fit_scales(df: DataFrame, numbers: Sequence[str]) -> tuple[int, dict[str, Scale]]:
    stat_exprs = (
        f"struct(min({name}), max({name}), avg({name}), stddev_pop({name}))"
        for name in numbers
    )
    n_rows, *column_stats = df.selectExpr("count(*)", *stat_exprs).first()
    # Detect constant columns by comparing min and max; floating-point error can leave their stddev just above 0.
    scales = {
        name: (
            Scale(mean, stddev)
            if min_value != max_value and stddev
            else Scale(min_value or 0.0, 1.0)
        )
        for name, (min_value, max_value, mean, stddev) in zip(
            numbers, column_stats, strict=True
        )
    }
    return n_rows, scales


@dataclass(frozen=True)
class Encoder:
    """Category levels and numeric scales, fitted on one DataFrame and reusable on any other.

    No reference level is dropped, and a null or unseen level encodes as all zeros. Scaling uses
    the population standard deviation, or 1 for a constant column.
    """

    n_rows: int
    levels: CategoryLevels
    scales: dict[str, Scale]

    @classmethod
    def fit(
        cls, df: DataFrame, categories: Sequence[str], numbers: Sequence[str]
    ) -> Encoder:
        """Fit on a materialized DataFrame. The ``numbers`` columns must contain only finite values."""
        levels, (n_rows, scales) = run_concurrently(
            df.sparkSession,
            lambda: CategoryLevels.fit(df, categories),
            lambda: _fit_scales(df, numbers),
        )
        return cls(n_rows, levels, scales)

    def stabilized(self) -> Encoder:
        """Return a copy with its scales rounded by :meth:`Scale.stabilized`."""
        return replace(
            self,
            scales={name: scale.stabilized() for name, scale in self.scales.items()},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<number>_z`` and ``<category>_index`` (zero-based; null for a null or unseen level)."""
        z_scores = {
            f"{name}_z": scale.standardize(name) for name, scale in self.scales.items()
        }
        return with_sql_columns(self.levels.attach(df), **z_scores)

    @property
    def indicators(self) -> str:
        """SQL for a transformed row's one-hot indicators, as one ``array<double>``. Models use the indexes instead."""
        blocks = ["array_repeat(0D, 0)"]
        for name, count in self.levels.counts.items():
            index = f"coalesce({name}_index, {count})"
            blocks += [
                f"array_repeat(0D, {index})",
                f"array_repeat(1D, int({index} < {count}))",
            ]
            blocks += [f"array_repeat(0D, {count - 1} - {index})"]
        return f"concat({', '.join(blocks)})"

    @property
    def scaled_numbers(self) -> str:
        """SQL for a transformed row's standardized numeric columns, as one ``array<double>``."""
        return array_of(f"{name}_z" for name in self.scales)


def explode_features(
    df: DataFrame, key: str, vector: str, names: DataFrame
) -> DataFrame:
    """Explode a feature vector into ``key, position, feature, value`` rows. ``names`` holds ``position, feature``."""
    exploded = df.selectExpr(key, f"posexplode({vector}) AS (position, value)")
    return lookup(exploded, names, ["position"], "inner").select(
        key, "position", "feature", "value"
    )
