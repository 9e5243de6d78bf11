"""Permutation importance: the drop in a network's performance when one variable is permuted."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tauline.functions.sql import with_sql_columns, create_local_df, to_aliased_columns
from tauline.learning.arrays import Sums
from tauline.learning.roc_areas import (
    HISTOGRAM_SCHEMA,
    compute_range_boundaries,
    compute_roc_aucs,
    build_score_histograms,
)
from tauline.learning.shards import Shard
from tauline.models.transactions.labelled import ClassCounts, pack_labelled
from tauline.models.transactions.networks import NetworkModel, Scorer
from tauline.storage.scratch import materialize

N_PERMUTATIONS = 3
SEED = 42
# Variables are permuted within shards of this many rows; each shard is a random sample of the data.
_SHUFFLED_ROWS = 4096
_SHARDS_PER_HISTOGRAM = 64

IMPORTANCE_SCHEMA = (
    "model string, variable string, n_rows bigint, auc double, auc_drop double, score_shift double,"
    " flags_changed double, driver_rank int"
)
_TRIAL_SCHEMA = "trial int, model string, variable string, place int, turn int"
_TRIAL_HISTOGRAM_SCHEMA = f"{HISTOGRAM_SCHEMA}, shift double, flips double"


def _permute_column(
    shard: Shard, col_index: int | None, repeat: int | None
) -> np.ndarray:
    """Return a copy of the shard's matrix with column ``col_index`` permuted, or unchanged if it is ``None``.

    A categorical variable is one compact column, so its indicators are permuted together and the encoding stays valid.
    """
    matrix = shard.matrix.copy()
    if col_index is not None:
        matrix[:, col_index] = np.random.default_rng(
            [SEED, shard.index, repeat]
        ).permutation(matrix[:, col_index])
    return matrix


@dataclass(frozen=True)
class _PermutationTrials:
    """Executor-side scoring of shards for each trial in ``plan``, whose rows follow ``_TRIAL_SCHEMA``."""

    plan: Sequence[tuple]
    scorers: Mapping[str, Scorer]
    lowest_flagged: Mapping[str, float]

    def cuts(self, n_rows: int, shards: Iterable[Shard]) -> Iterator[tuple[int, Sums]]:
        for shard in (shard for shard in shards if shard.index == 0):
            for trial, model, _, col_index, repeat in self.plan:
                yield trial, {
                    "cuts": compute_range_boundaries(
                        self.scorers[model](_permute_column(shard, col_index, repeat)),
                        n_rows,
                    )
                }

    def pieces(
        self, boundaries: Mapping[int, np.ndarray], shards: Iterator[Shard]
    ) -> Iterator[pa.RecordBatch]:
        while shard_batch := list(islice(shards, _SHARDS_PER_HISTOGRAM)):
            is_fraud = np.concatenate(
                [shard.matrix[:, -1] == 1 for shard in shard_batch]
            )
            baseline_scores = {}
            for trial, model, variable, col_index, repeat in self.plan:
                scores = np.concatenate(
                    [
                        self.scorers[model](_permute_column(shard, col_index, repeat))
                        for shard in shard_batch
                    ]
                )
                columns = build_score_histograms(
                    trial, scores, is_fraud, boundaries.get(trial, np.empty(0))
                )
                scores = scores.astype(np.float64)
                threshold = self.lowest_flagged[model]
                if variable is None:
                    baseline_scores[model] = scores
                shift, flips = np.zeros((2, len(columns["part"])))
                shift[0] = np.abs(scores - baseline_scores[model]).sum()
                flips[0] = np.count_nonzero(
                    (scores >= threshold) != (baseline_scores[model] >= threshold)
                )
                yield pa.record_batch({**columns, "shift": shift, "flips": flips})


def permutation_importance(
    test_df: DataFrame,
    models: Mapping[str, NetworkModel],
    n_repeats: int = N_PERMUTATIONS,
) -> DataFrame:
    """Rank variables by permutation importance on a materialized test set, for networks that share a preprocessor.

    ``auc_drop`` is the exact decrease in ROC AUC, ``score_shift`` the mean absolute score change and
    ``flags_changed`` the fraction of decisions that flip. Ranks are ordered by ``auc_drop``, then ``score_shift``.
    """
    spark = test_df.sparkSession
    class_counts = ClassCounts.of(test_df)
    preprocessor = next(iter(models.values())).preparation
    if not class_counts.total:
        return create_local_df(spark, IMPORTANCE_SCHEMA)
    variables = enumerate(
        [*preprocessor.encoder.scales, *preprocessor.encoder.levels.counts]
    )
    permutations = [
        (None, None, None),
        *(
            (name, col_index, repeat)
            for col_index, name in variables
            for repeat in range(n_repeats)
        ),
    ]
    plan = [
        (trial, *config)
        for trial, config in enumerate(
            (model, *permutation) for model in models for permutation in permutations
        )
    ]

    scorers = {name: model.scorer() for name, model in models.items()}
    runner = _PermutationTrials(
        plan, scorers, {name: model.lowest_flagged for name, model in models.items()}
    )
    with pack_labelled(
        test_df, preprocessor, class_counts, _SHUFFLED_ROWS, exact=True
    ) as packed:
        boundaries = {
            trial: result["cuts"]
            for trial, result in packed.shards.sum(
                partial(runner.cuts, class_counts.total)
            ).items()
        }
        histograms_df = packed.shards.map(
            partial(runner.pieces, boundaries), _TRIAL_HISTOGRAM_SCHEMA
        )
        auc_df = materialize(
            compute_roc_aucs(
                histograms_df, len(plan) * class_counts.total, "shift", "flips"
            )
        )

    metric_exprs = {
        "score_shift": f"shift / {class_counts.total}",
        "flags_changed": f"flips / {class_counts.total}",
    }
    trials_df = with_sql_columns(auc_df, trial="curve", **metric_exprs).join(
        create_local_df(spark, _TRIAL_SCHEMA, plan), "trial"
    )
    trials_df = with_sql_columns(
        trials_df, auc="max(if(variable IS NULL, area, NULL)) OVER (PARTITION BY model)"
    )

    mean_exprs = {name: f"avg({name})" for name in metric_exprs}
    aggregations = to_aliased_columns(
        n_rows=f"{class_counts.total}L",
        auc="max(auc)",
        auc_drop="avg(auc - area)",
        **mean_exprs,
    )
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY auc_drop DESC, score_shift DESC, variable)"
    return with_sql_columns(
        trials_df.filter("variable IS NOT NULL")
        .groupBy("model", "variable")
        .agg(*aggregations),
        driver_rank=rank_expr,
    )
