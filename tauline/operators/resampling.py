"""Cluster bootstrap: resampling whole units or customers, and percentile intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tauline.functions.hashing import poisson_count, uniform_bits, uniform_index
from tauline.functions.sql import with_sql_columns, double, to_aliased_columns
from tauline.operators.ordering import number_rows
from tauline.operators.skew import can_broadcast, spread
from tauline.storage.scratch import checkpoint

_DRAWS_PER_TASK = 2_000_000
# Grouping draws requires a sort, so these tasks get fewer draws than tasks that only generate them.
GROUPED_DRAWS_PER_TASK = 400_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Number of replicates, random seed and confidence level for a bootstrap."""

    replicates: int = 50
    seed: int = 42
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if self.replicates < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "A bootstrap needs at least one replicate and a confidence between 0 and 1"
            )


DEFAULT_BOOTSTRAP = BootstrapConfig()


class ClusterResampler:
    """Samples exactly N of N clusters with replacement, for any number of replicates at once.

    ``clusters`` has one row per cluster and is indexed in ascending key order. Each draw selects a
    cluster by hashing its replicate and position, so all resamples come from a single equi-join with
    uniformly distributed join keys. If ``members`` is given, with a few rows per cluster, each draw
    includes all member rows of its cluster.
    """

    def __init__(
        self,
        clusters: DataFrame,
        key: str,
        config: BootstrapConfig = DEFAULT_BOOTSTRAP,
        members: DataFrame | None = None,
    ):
        self.bootstrap = config
        indexed_clusters, self.size = number_rows(clusters, [key], "_number")
        if members is not None:
            indexed_clusters = checkpoint(indexed_clusters.join(members, key))
        self._is_small = can_broadcast(indexed_clusters)
        # Either hint prevents Spark from broadcasting the draws, which are narrow but the larger side of the join.
        self._numbered = indexed_clusters.hint(
            "broadcast" if self._is_small else "merge"
        )

    def resample(
        self, replicates: range | None = None, reused: bool = False
    ) -> DataFrame:
        """Return the sampled rows with their ``replicate`` and their position within it, ``boot_unit``.

        Set ``reused`` if several actions will read the result, to avoid repeating a shuffle join for each.
        """
        spark = self._numbered.sparkSession
        replicates = (
            range(self.bootstrap.replicates) if replicates is None else replicates
        )
        n_draws = len(replicates) * self.size
        n_partitions = max(
            spark.sparkContext.defaultParallelism, n_draws // _DRAWS_PER_TASK
        )
        draw_ids = spark.range(
            replicates.start * self.size,
            replicates.stop * self.size,
            numPartitions=n_partitions,
        )
        if reused and not self._is_small:
            return self._join_once(draw_ids, n_draws)
        draws = with_sql_columns(
            draw_ids.select(*to_aliased_columns(**self._place("id"))),
            _number=self._pick("replicate", "boot_unit"),
        )
        return draws.join(self._numbered, "_number").drop("_number")

    def _place(self, draw_id_col: str) -> dict[str, str]:
        """Return SQL expressions that derive ``replicate`` and ``boot_unit`` from a sequential draw ID."""
        n_clusters = max(self.size, 1)
        return {
            "replicate": f"int({draw_id_col} DIV {n_clusters})",
            "boot_unit": f"{draw_id_col} % {n_clusters}",
        }

    def _pick(self, replicate: str, boot_unit: str) -> str:
        """Return a SQL expression for the index of the cluster that a draw selects."""
        return uniform_index(
            max(self.size, 1), self.bootstrap.seed, replicate, boot_unit
        )

    def _join_once(self, draw_ids: DataFrame, n_draws: int) -> DataFrame:
        """Checkpoint each sampled cluster once with an array of its draw IDs, and explode the array on read.

        Each array has about one element per replicate, regardless of the number of clusters.
        """
        parallelism = draw_ids.sparkSession.sparkContext.defaultParallelism
        n_partitions = (
            max(1, math.ceil(n_draws / GROUPED_DRAWS_PER_TASK / parallelism))
            * parallelism
        )
        # The cluster index is derived from the draw ID, so only the ID has to be shuffled.
        position_exprs = self._place("_serial")
        cluster_index_expr = self._pick(**position_exprs)
        draws = with_sql_columns(
            draw_ids.toDF("_serial").repartition(
                n_partitions, expr(cluster_index_expr)
            ),
            _number=cluster_index_expr,
        )
        # A window shares its sort with the join; a groupBy with collect_list would add two more sorts.
        grouped_draws = with_sql_columns(
            draws, _serials="collect_list(_serial) OVER (PARTITION BY _number)"
        )
        one_row_per_cluster = grouped_draws.filter("_serial = _serials[0]").drop(
            "_serial"
        )
        resampled_df = with_sql_columns(
            checkpoint(one_row_per_cluster.join(self._numbered, "_number")),
            _serial="explode(_serials)",
        )
        return resampled_df.select(*to_aliased_columns(**position_exprs), "*").drop(
            "_number", "_serials", "_serial"
        )


def add_poisson_weights(
    clusters: DataFrame, key: str, config: BootstrapConfig
) -> DataFrame:
    """Add ``replicate`` and ``weight``, the number of times a cluster appears in a resample of about N clusters.

    Independent Poisson weights approach exact resampling as N grows, and need neither row
    numbering nor a join.
    """
    df = with_sql_columns(
        spread(clusters), replicate=f"explode(sequence(0, {config.replicates - 1}))"
    )
    df = with_sql_columns(df, _bits=uniform_bits(config.seed, "replicate", key))
    return (
        with_sql_columns(df, weight=poisson_count("_bits"))
        .filter("weight > 0")
        .drop("_bits")
    )


def add_percentile_intervals(
    point_estimates: DataFrame,
    replicates: DataFrame,
    keys: Sequence[str],
    estimate_col: str,
    confidence: float,
) -> DataFrame:
    """Add ``n_replicates`` and the interval bounds ``lo`` and ``hi`` to each row of ``point_estimates``.

    ``replicates`` has one ``estimate_col`` value per key and replicate, so group size is bounded by
    the number of replicates and the interpolated percentiles can be computed exactly.
    """
    tail_probability = (1 - confidence) / 2
    intervals = replicates.groupBy(*keys).agg(
        *to_aliased_columns(
            n_replicates=f"count({estimate_col})",
            lo=f"percentile({estimate_col}, {double(tail_probability)})",
            hi=f"percentile({estimate_col}, {double(1 - tail_probability)})",
        )
    )
    return with_sql_columns(
        point_estimates.join(intervals, list(keys), "left"),
        n_replicates="coalesce(n_replicates, 0)",
    )
